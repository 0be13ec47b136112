from starloom.llm.frames import IntermediateTables
from starloom.llm.votes import VOTE_SCALE, VoteWeights, weight_to_count, with_vote_key
from tests.llm.support import documents, apply_random_edits, generate_text


def weights(spark, texts):
    docs = with_vote_key(documents(spark, list(enumerate(texts))))
    with IntermediateTables(spark) as intermediates:
        return [
            row["weight"]
            for row in VoteWeights(docs, intermediates)
            .weigh(docs)
            .orderBy("doc_id")
            .collect()
        ]


def test_duplicates_are_downweighted_and_other_documents_keep_full_weight(spark):
    full_weight_texts = [
        None,
        None,
        "",
        "too short",
        "too short",
        *(generate_text(n) for n in range(15)),
    ]
    near_duplicates = [
        apply_random_edits(generate_text("base", 400), n, 1) for n in range(100)
    ]
    actual = weights(
        spark, [*full_weight_texts, *[generate_text("copied")] * 8, *near_duplicates]
    )
    assert actual[:28] == [VOTE_SCALE] * 20 + [VOTE_SCALE // 8] * 8
    assert VOTE_SCALE / 2 < sum(actual[28:]) < 2 * VOTE_SCALE


def test_duplicates_are_downweighted_regardless_of_corpus_size(spark):
    duplicates = [generate_text("pair", 6)] * 2 + [generate_text("four", 6)] * 4
    assert weights(spark, [*duplicates, generate_text("rest", 200_000)]) == [
        VOTE_SCALE // 2
    ] * 2 + [VOTE_SCALE // 4] * 4 + [VOTE_SCALE]


def test_corpus_without_shingles_is_not_downweighted(spark):
    assert weights(spark, []) == []
    assert weights(spark, [None, "a b", "a b"]) == [VOTE_SCALE] * 3


def test_weight_to_count_rounds_up(spark):
    weights_df = spark.createDataFrame(
        [(0,), (1,), (VOTE_SCALE,), (VOTE_SCALE + 1,)], "weight long"
    )
    assert [
        row[0] for row in weights_df.select(weight_to_count("weight")).collect()
    ] == [0, 1, 1, 2]
