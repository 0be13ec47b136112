from collections import defaultdict

from starloom.llm.lines import drop_shared_lines
from tests.llm.support import (
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def key(line):
    return lower(line.strip(" \t\n\x0b\x0c\r"))


def deduplicate_lines_brute_force(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[key(line)] |= {doc_id} - {None}
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if owner_by_line.get(key(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_deduplication_matches_brute_force(spark, as_if_large):
    footer = "Subscribe to our letter"
    rare_line = "Only two documents say this"
    short_line = "😀" * 19
    rows = [
        *(
            (100 + n, f"{generate_text(n, 9)}\n{footer}\n\n{short_line}\n{short_line}É")
            for n in range(30)
        ),
        (20, f"\x0b{footer.upper()} \r\n{rare_line}\n{rare_line}\n{short_line}é"),
        (21, f"{rare_line}\n{footer}\u00a0"),
        (22, footer),
        (200, f"{footer}\n{footer}\n"),
        (23, f"{footer}\nx\n" * 20_000),
        *make_edge_case_rows(),
    ]
    result_df = drop_shared_lines(add_conflicting_columns(documents(spark, rows)))
    expected = [(*row, "key", "lines") for row in deduplicate_lines_brute_force(rows)]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped", "key", "lines"),
        expected,
    )
