import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import licenses
from starloom.llm.jobs import license_findings
from starloom.llm.license_templates import LICENSE_PHRASES, TEMPLATES
from starloom.llm.licenses import Automaton, scan_licenses
from tests.llm.support import (
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_dicts

# The notices and copyright holders below are fictional test data.
ISC = """Copyright (c) 2031 Example Widget Club

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    'licensed UNDER the terms of the\n * Apache License, Version 2.0 (the "License");': [
        "apache-2.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "available under a Creative Commons Attribution-ShareAlike 4.0 International License": [
        "cc-by-sa-4.0"
    ],
    ISC: ["isc"],
    ISC.replace("and/or", "and").partition("\n")[2]: ["isc"],
    ISC.replace("any purpose", "any peaceful purpose"): [],
    "Released under the Apache License, Version 1.1": [],
    "The MIT License is short.": [],
    "Text is available under CC BY-SA 3.0.": ["cc-by-sa-3.0"],
    "licensed under a Creative Commons Attribution-NoDerivs 2.5 Generic License": [
        "cc-by-nd-2.5"
    ],
    "Licensed under CC BY 5.0.": [],
    "Released under CC0.": ["cc0-1.0"],
    "Distributed under the Boost Software License, Version 1.0.": ["bsl-1.0"],
    "made available under the terms of the Eclipse Public License 2.0": ["epl-2.0"],
    "under the terms of the GNU Free Documentation License, Version 1.3": ["gfdl-1.3"],
    "See the GNU GPL v2, or the GNU AGPL version 3.": ["gpl-2.0", "agpl-3.0"],
}


def test_required_license_text_must_match_exactly(spark):
    rows = [
        (n, f"{generate_text(n, 30)}\n{notice}\n{generate_text(-n, 5)}")
        for n, notice in enumerate(LICENSE_NOTICES)
    ]
    scanned_df = scan_licenses(add_conflicting_columns(documents(spark, rows)))
    matches_by_doc = {
        row["doc_id"]: row["matches"] for row in collect_dicts(scanned_df)
    }
    assert [
        [match["label"] for match in matches_by_doc[n]] for n in range(len(rows))
    ] == list(LICENSE_NOTICES.values())
    assert (
        matches_by_doc[0][0]["start"],
        matches_by_doc[0][0]["end"],
        matches_by_doc[6][0]["start"],
    ) == (30, 35, 30)
    assert 1 >= matches_by_doc[6][0]["score"] > matches_by_doc[7][0]["score"] > 0


@given(st.lists(st.text("abcd", max_size=30), max_size=4))
@settings(deadline=None, max_examples=300)
def test_automaton_matches_equivalent_regex(texts):
    automaton = Automaton(
        "<<beginOptional>> d <<endOptional>> a <<beginOptional>> b <<beginOptional>> b <<endOptional>> <<endOptional>>"
        '<<var;match="c|d a">> <<var;name="any";match=".+">> c'
    )
    pattern = re.compile("d?a(bb?)?(c|da).+c")
    words = licenses._words(pa.array([" ".join(text) for text in texts], pa.string()))
    matches = automaton.run(words.hashes(), words.bounds)
    for text, doc_start, doc_end in zip(texts, words.bounds, words.bounds[1:]):
        spans = [
            (start - doc_start, end - doc_start)
            for start, end, _ in matches
            if doc_start <= start < doc_end
        ]
        assert bool(spans) == bool(pattern.search(text))
        assert all(
            end <= len(text) and pattern.fullmatch(text[start:end])
            for start, end in spans
        )


def render_license_template(markup, copyright_holder):
    rendered = re.sub(
        r'<<var;[^>]*match="([^|"]*)[^>]*>>',
        lambda match: match[1].replace(".+", copyright_holder),
        markup,
    )
    return re.sub("<<.*?>>", "", rendered)


@pytest.mark.parametrize("size", [21, 5000])
@pytest.mark.parametrize("label", ["bsd-3-clause", "zlib"])
def test_template_variable_matches_any_length(label, size):
    markup = dict(TEMPLATES)[label]
    automaton = Automaton(markup)
    words = licenses._words(
        pa.array([render_license_template(markup, "member, " * size)])
    )
    assert automaton.run(words.hashes(), words.bounds).tolist() == [
        [0, words.bounds[1], automaton.most_words]
    ]


@pytest.mark.parametrize(
    "wildcard, texts, spans",
    [
        (".+", ["a x b c a x b d"], [[0, 4], [4, 8]]),
        (".+", ["a x b e" + " x" * 30 + " b c"], [[0, 36]]),
        (".+", ["a x", "", "x b c", "a b c", "a x b", "c"], []),
        (".*", ["a", "b c", "a b c"], [[3, 6]]),
    ],
)
def test_wildcard_is_non_greedy_and_stays_within_document(wildcard, texts, spans):
    automaton = Automaton(f'a <<var;match="{wildcard}">> b <<var;match="c|d">>')
    words = licenses._words(pa.array(texts))
    assert automaton.run(words.hashes(), words.bounds)[:, :2].tolist() == spans


@pytest.mark.parametrize(
    "label, markup", TEMPLATES, ids=[label for label, _ in TEMPLATES]
)
def test_rendered_template_matches_only_its_own_label(label, markup):
    words = licenses._words(pa.array([render_license_template(markup, "Example Club")]))
    assert {
        template_label
        for template_label, template in TEMPLATES
        if len(Automaton(template).run(words.hashes(), words.bounds))
    } == {label}


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        '<<var;match=".+">> a',
        "<<beginOptional>> a <<endOptional>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton(markup)


def test_phrase_detection_matches_brute_force(spark, tmp_path):
    rows = [*make_edge_case_rows(), (20, "CC-BY cc_by, ALL\nrights [reserved] écc by")]
    rows += [(21, "a general public"), (22, "license cc by")]

    def build_expected_row(doc_id, text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        phrases = [(label, phrase.split()) for label, phrase in LICENSE_PHRASES]
        labels_by_offset = {
            i: label
            for i in range(len(words))
            for label, phrase in phrases
            if words[i : i + len(phrase)] == phrase
        }
        labels = ",".join(sorted(set(labels_by_offset.values())))
        offset_range = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        return (
            doc_id,
            len(words),
            len(labels_by_offset),
            *offset_range,
            labels,
            labels,
            0.0,
        )

    assert_same_rows(
        license_findings(spark, write_corpus(tmp_path, rows)),
        [build_expected_row(*row) for row in rows],
    )
