from pyspark.sql.functions import avg, col

from examlake.llm import jobs
from examlake.llm.language import build_dictionaries, identify_languages
from examlake.sources.tables import load_table
from tests.llm.support import ROWS_WITH_INVALID_KEYS, documents
from tests.support import assert_rows

# Synthetic test data.
ENGLISH = "the children walked through their quiet garden while mother was reading another story about ships"
GERMAN = "die kinder gingen durch ihren stillen hof während der vater eine geschichte über schiffe vorlas"


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = jobs.document_languages(spark, sample_dir).join(
        load_table(spark, sample_dir, "documents"), "doc_id"
    )
    accuracy = avg((col("lang_pred") == col("lang")).cast("int"))
    accuracy_by_language = dict(
        predictions_df.where("held_out").groupBy("lang").agg(accuracy).collect()
    )
    assert len(accuracy_by_language) == 4 and min(accuracy_by_language.values()) >= 0.95


def test_classifies_full_text_and_rejects_low_margin_predictions(spark):
    training_rows = [
        (1, ENGLISH, "en"),
        (2, ENGLISH, "en"),
        (3, GERMAN, "de"),
        (4, "123", "xx"),
        (5, "qqq", None),
    ]
    dictionaries = build_dictionaries(documents(spark, training_rows))
    assert list(dictionaries) == ["en", "de"]
    texts = [
        ENGLISH.upper(),
        f"{ENGLISH} " * 50 + f"{GERMAN} " * 500,
        "ζξψ zzqx",
        None,
        "",
        "12 + 3 €",
    ]
    predictions_df = identify_languages(
        documents(spark, list(enumerate(texts))), dictionaries
    )
    expected = [
        (0, "en", "en"),
        (1, "de", "de"),
        (2, "en", "und"),
        *((n, "und", "und") for n in (3, 4, 5)),
    ]
    assert_rows(predictions_df.drop("margin"), expected)


def test_handles_edge_case_rows_and_limits_dictionary_size(spark):
    docs_df = documents(spark, ROWS_WITH_INVALID_KEYS)
    dictionaries = build_dictionaries(
        docs_df, rows_per_language=4, dictionary_bytes=200
    )
    assert dictionaries and all(
        0 < len(content) <= 200 for content in dictionaries.values()
    )
    predictions = identify_languages(docs_df, dictionaries).collect()
    assert len(predictions) == len(ROWS_WITH_INVALID_KEYS) and all(
        0 <= row.margin <= 1 for row in predictions
    )


def test_handles_zero_or_one_language(spark):
    docs_df = documents(spark, [(1, "word")])
    assert build_dictionaries(documents(spark, [])) == {}
    assert_rows(identify_languages(docs_df, {}), [(1, "und", 0.0, "und")])
    assert_rows(identify_languages(docs_df, {"en": b"a"}), [(1, "en", 1.0, "en")])
