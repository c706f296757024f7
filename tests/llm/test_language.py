import pytest
from pyspark.sql.functions import col, crc32, when

from duebook.llm.corpus import read_table
from duebook.llm.language import identify_languages, train_dictionaries
from duebook.llm.queries import document_languages
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)

# Syllables for two synthetic languages.
SYLLABLES = {
    "soft": "la li lo ma mi mo na ni no",
    "hard": "krz tak gur pek dzi rup xut éz",
}


def generate_language_text(language, seed, num_words=80):
    return generate_text(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def dictionaries(spark):
    languages = ["soft", "soft", "hard"] * 20
    rows = [
        (seed, generate_language_text(language, seed), language)
        for seed, language in enumerate(languages)
    ]
    invalid_rows = [
        (None, None, "mute"),
        (1, "123 !", "digits"),
        (2, generate_language_text("hard", 0), None),
    ]
    return train_dictionaries(table(spark, "documents", rows + invalid_rows))


def test_trains_only_on_labelled_texts_with_letters_and_orders_by_frequency(
    dictionaries,
):
    assert list(dictionaries) == ["soft", "hard"]


def test_identifies_languages_of_held_out_documents(spark, sample):
    ground_truth = read_table(spark, sample, "documents")
    rows = (
        document_languages(spark, sample)
        .join(ground_truth, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert 250 < len(rows) < 420
    assert sum(row.lang_pred == row.lang for row in rows) > 0.98 * len(rows)
    assert sum(row.rejected for row in rows) < 0.03 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    corrupted_label = when(is_held_out, "forged").otherwise(col("lang"))
    docs = read_table(spark, sample, "documents").withColumn("lang", corrupted_label)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        document_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(document_languages(spark, sample))


def test_handles_edge_case_texts(spark, dictionaries):
    long_text_with_misleading_prefix = (
        generate_language_text("soft", 1, 2000)
        + " "
        + generate_language_text("hard", 2, 200_000)
    )
    texts = [
        None,
        "",
        "12 + 34",
        "x",
        generate_language_text("hard", 99).upper(),
        long_text_with_misleading_prefix,
    ]
    result_df = identify_languages(make_documents_df(spark, texts), dictionaries)
    assert collect_sorted_rows(result_df, "doc_id", "lang_pred", "rejected") == [
        (0, "und", True),
        (1, "und", True),
        (2, "und", True),
        (3, "soft", True),
        (4, "hard", False),
        (5, "hard", False),
    ]


def test_tie_resolves_to_first_language_and_is_rejected(spark, dictionaries):
    identical_dictionaries = {"b": dictionaries["soft"], "a": dictionaries["soft"]}
    result_df = identify_languages(
        make_documents_df(spark, [generate_language_text("soft", 99)]),
        identical_dictionaries,
    )
    assert collect_sorted_rows(result_df) == [(0, "b", 0.0, True)]


def test_rejects_unknown_language(spark, dictionaries):
    unknown_language_docs = make_documents_df(
        spark, [generate_text(0, 200, "жа ку ми ро ще фы")]
    )
    assert collect_sorted_rows(
        identify_languages(unknown_language_docs, dictionaries), "rejected"
    ) == [(True,)]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, dictionaries):
    docs = add_conflicting_columns(
        table(spark, "documents", [(None, generate_language_text("hard", 99))] * 2),
        "score",
    )
    result_df = identify_languages(docs, dictionaries, keep=["doc_id", "score", "kept"])
    assert result_df.columns == ["doc_id", "kept", "lang_pred", "score", "rejected"]
    assert (
        collect_sorted_rows(result_df, "doc_id", "kept", "lang_pred")
        == [(None, "clash", "hard")] * 2
    )


def test_handles_empty_tables(spark, dictionaries):
    assert train_dictionaries(make_documents_df(spark, [])) == {}
    assert (
        collect_sorted_rows(
            identify_languages(make_documents_df(spark, []), dictionaries)
        )
        == []
    )
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, ["words"]), {})
    ) == [(0, "und", 0.0, True)]


def test_training_enforces_sample_size_and_language_limits(spark):
    docs = table(
        spark, "documents", [(n, generate_text(n, 500), f"l{n % 3}") for n in range(60)]
    )
    trained_dictionaries = train_dictionaries(docs, excerpts=4, excerpt_chars=50)
    assert max(map(len, trained_dictionaries.values())) <= 4 * 51 + 1
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(docs, max_languages=2)
