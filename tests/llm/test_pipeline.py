import corpus_pipeline
from courtside.llm.tables import SCHEMAS
from courtside.session import store
from tests.llm.corpus import random_text, table, with_conflicting_columns


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    passage = random_text(1, 60)
    unique_text = random_text(2, 40)
    long_text = random_text(3, 20_000)
    texts = {
        # The insults are synthetic test data.
        0: f"{passage}\nidiot moron scum",
        1: f"{random_text(4, 30)}\n{passage}",
        2: f"{passage}\n{unique_text}",
        3: passage,
        4: long_text,
        5: f"{long_text} more",
        6: None,
        7: "",
        None: random_text(5, 30),
    }
    rows = [(key, text, None, None, None) for key, text in texts.items()]
    table(spark, SCHEMAS["labels"], []).write.parquet(str(tmp_path / "labels.parquet"))
    df = input_df = with_conflicting_columns(
        table(spark, SCHEMAS["documents"], [*rows, rows[1]]), "score", "removed_lines"
    )
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = store(stage(spark, df, str(tmp_path)), name)
        assert df.dtypes == input_df.dtypes
        ids_by_stage.append(sorted((row.doc_id for row in df.collect()), key=str))
    assert ids_by_stage == [
        [1, 1, 2, 3, 4, 5, 6, 7, None],
        [1, 1, 2, 4, 5, 6, 7, None],
        [1, 2, 4, 6, None],
    ]
    modified_docs = {
        row.doc_id: (row.text, row.n_chars)
        for row in df.collect()
        if row.text != texts[row.doc_id]
    }
    assert modified_docs == {2: (unique_text, len(unique_text))}
    chunks = corpus_pipeline.pack_sequences(spark, df, str(tmp_path)).collect()
    assert {row.doc_id for row in chunks} == set(ids_by_stage[-1]) and len(chunks) > 20


def test_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, SCHEMAS[name], []).write.parquet(str(tmp_path / f"{name}.parquet"))
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert chunks_df.collect() == []
