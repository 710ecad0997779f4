from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from footfall.llm.pieces import read_model
from footfall.workspace import pin
from tests.llm.support import (
    documents,
    replace_words,
    generate_words,
    records,
    text,
    with_conflicting_columns,
)


def test_each_stage_applies_its_transformation(spark):
    article = generate_words(0, 200)
    passage = generate_words(1, 60)
    texts = {
        1: text(article),
        2: text(article),
        3: text(replace_words(article, 100)),
        4: "too short",
        5: text(f"{word}###" for word in generate_words(2, 100)),
        6: text(generate_words(3, 40), passage),
        7: text(generate_words(4, 100), passage),
        8: text(passage),
    }
    rows = [
        (doc_id, content, "en", "b" if doc_id == 7 else "a", len(content))
        for doc_id, content in texts.items()
    ]
    docs, stage_outputs = documents(spark, rows), []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = pin(stage(spark, docs, ""))
        stage_outputs.append(records(docs))

    ids = [sorted(row["doc_id"] for row in output) for output in stage_outputs]
    assert ids[:3] == [[1, 2, 3, 6, 7, 8], [1, 6, 7, 8], [1, 6, 7]]
    deduplicated = {row["doc_id"]: row["text"] for row in stage_outputs[2]}
    assert deduplicated == {
        1: texts[1],
        6: texts[6],
        7: text(generate_words(4, 100)) + " ",
    }
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[2])
    assert ids[3] == ids[4] == [1, 6, 6, 7]
    processor = SentencePieceProcessor(model_proto=read_model())
    assert all(
        processor.decode(row["ids"]) == deduplicated[row["doc_id"]]
        for row in stage_outputs[4]
    )


def test_each_stage_handles_edge_case_rows(spark):
    duplicate_row = (2, text(generate_words(0, 60)))
    rows = [
        (None, None),
        (1, ""),
        duplicate_row,
        duplicate_row,
        (None, text(generate_words(1, 80_000))),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    stage_outputs = [
        records(stage(spark, docs, "")) for _, stage in corpus_pipeline.PIPELINE_STAGES
    ]
    output_counts = [
        Counter(row["doc_id"] for row in output) for output in stage_outputs
    ]
    input_counts = {None: 2, 1: 1, 2: 2}
    assert output_counts == [
        {None: 1, 2: 2},
        {None: 1, 1: 1, 2: 1},
        input_counts,
        input_counts | {2: 4},
        input_counts,
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
        and result_df.isEmpty()
    )
