from collections import Counter

import pytest

import corpus_pipeline
from shopmart.llm import inputs, pieces
from tests.llm.corpus import make_documents_df, generate_text, with_clashing_columns


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(doc_id, 1, 0) for doc_id in range(0, 60, 2)] + [
        (None, None, None),
        (70, 0, None),
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_the_previous_stage_output(spark, folder):
    clean_rows = [(n, generate_text(n, 200), "abc"[n % 3]) for n in range(60)]
    clean_rows += [
        (None, generate_text(60, 200), None),
        (61, generate_text(61, 20_000), "a"),
    ]
    rows = [
        (n, f"{text}\nka lo mi" if source == "b" else text, source)
        for n, text, source in clean_rows
    ]
    rows += [rows[0], (62, rows[3][1] + " lo", "c")]
    # Synthetic spam, plus rows with null or empty text.
    rows += [(70, "BUY NOW!! " * 200, "a"), (71, None, "a"), (72, "", None)]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    columns, outputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        outputs.append(docs_df)

    selected, stripped, deduplicated, mixed = (
        Counter(df.select("doc_id", "text", "source").collect()) for df in outputs[:4]
    )
    assert selected == Counter(rows[:-3])
    assert stripped == Counter([*clean_rows, *rows[-5:-3]])
    assert outputs[1].filter("n_chars != length(text)").isEmpty()
    assert deduplicated == Counter(clean_rows)
    assert set(mixed) <= set(clean_rows) and set(mixed.values()) == {1, 2}
    decoded_df = docs_df.select(
        "doc_id", pieces.decode("ids", inputs.load_piece_vocabulary(spark))
    )
    assert Counter(decoded_df.collect()) == {
        row[:2]: 2 * count for row, count in mixed.items()
    }


def test_empty_input(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
