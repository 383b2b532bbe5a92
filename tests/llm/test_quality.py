"""Test quality metrics, individual rules, and the cascade's ordering and short-circuiting."""

import duckdb
import pytest
from pyspark.sql.functions import array, col, raise_error

from tallyhouse.llm.quality import (
    RULES,
    Step,
    assess_quality,
    document_quality,
    filter_quality,
    first_failed_rule,
    plan_cascade,
)
from tallyhouse.statements import load_statement
from tests.llm.texts import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, sample_folder


def rule_violating_texts():
    """Map each rule name to a synthetic text that violates only that rule."""
    rng = RandomTextGenerator(0)
    return {
        "too_short": rng.prose(49),
        "repetitive": f"{rng.prose(30)} " * 2,
        "full_of_symbols": " | ".join(rng.words(60)),
        "shouting": rng.prose(60).upper(),
        "few_letters": " ".join(map(str, range(1000, 1060))),
        "odd_word_length": " ".join("".join(rng.words(4)) for _ in range(60)),
        "mostly_duplicate_lines": rng.prose(90) + "\nMore" * 5,
        "abusive": f"You idiot, {rng.prose(60)} what a Loser.",
    }


def assert_matches_statement(spark, data_dir, file_pattern):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/{file_pattern}'")
        expected = connection.sql(load_statement("document_quality")).to_arrow_table()
    assert_same_rows(document_quality(spark, data_dir), expected)


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (1, "a b c d a b c\n \n \n<é> 🙂\n<é> 🙂\n<é> 🙂 "),
        (2, "x x x x"),
        (3, None),
    ]
    assert collect_sorted_rows(assess_quality(make_documents_df(spark, rows))) == [
        (1, 13, 19, 6, 1, 12, True, False),
        (2, 4, 4, 0, 0, 4, True, False),
        (3, 0, 0, 0, 0, 0, True, False),
    ]


def test_edge_cases_match_reference_sql(spark, tmp_path):
    rng = RandomTextGenerator(1)
    half_repeated = f"{rng.prose(15)} " * 2 + rng.prose(30)
    texts = [
        *rule_violating_texts().values(),
        *EDGE_CASE_TEXTS,
        rng.prose(50),
        half_repeated,
        rng.prose(999),
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_statement(spark, str(tmp_path), "documents.parquet/*.parquet")


def test_sample_data_matches_reference_sql(spark):
    assert_matches_statement(spark, sample_folder("sf0.001"), "documents.parquet")


def test_each_rule_rejects_only_its_own_violation(spark):
    docs_df = make_documents_df(
        spark, enumerate(map(rule_violating_texts().get, RULES))
    )
    violations_df = docs_df.select(
        "doc_id", array(*(rule(col("text")) for rule in RULES.values()))
    )
    indices = range(len(RULES))
    assert collect_sorted_rows(violations_df) == [
        (doc_id, [rule_index == doc_id for rule_index in indices]) for doc_id in indices
    ]


def test_filter_keeps_clean_rows_and_all_columns_without_python_udfs(spark, capsys):
    clean_texts = [
        RandomTextGenerator(2).prose(50),
        RandomTextGenerator(3).prose(100_000),
    ]
    rows = with_edge_case_rows([*clean_texts, *rule_violating_texts().values()])
    filtered_df = filter_quality(make_documents_df(spark, rows))
    assert collect_sorted_rows(filtered_df) == sort_rows(
        (*row, *CLASHING_COLUMNS) for row in rows if row[1] in clean_texts
    )
    filtered_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_orders_rules_by_rejection_rate_per_cost(spark):
    rules = {"never": lambda text: text == "?", "half": lambda text: text == "a"}
    cascade = plan_cascade(make_documents_df(spark, [(1, "a"), (2, None)]), rules)
    assert [(step.name, step.rejected) for step in cascade] == [
        ("half", 0.5),
        ("never", 0.0),
    ]
    cheap_step = Step("cheap", None, 0.1, 0.1)
    strict_step = Step("strict", None, 9.0, 0.9)
    assert cheap_step.merit > strict_step.merit


def test_cascade_short_circuits_on_first_failed_rule(spark):
    cascade = [
        Step("first", lambda text: text == "a", 0, 0),
        Step("second", lambda text: raise_error(text).cast("boolean"), 0, 0),
    ]
    assert collect_sorted_rows(
        make_documents_df(spark, [(1, "a")]).select(first_failed_rule(cascade))
    ) == [("first",)]


@pytest.mark.parametrize("operator", [filter_quality, assess_quality])
def test_empty_input(spark, operator):
    assert collect_sorted_rows(operator(make_documents_df(spark, []))) == []
