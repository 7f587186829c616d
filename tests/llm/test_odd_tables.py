"""Test every text operator on nulls, duplicate rows, column name collisions and empty input."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from milepost.llm import fingerprints, pii, queries, repeats, simhash
from milepost.llm.language import LanguageIdentifier
from milepost.llm.quality import QualityClassifier
from milepost.llm.toxicity import ToxicityScorer
from milepost.sources.tables import create_small_table
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, labels, prose
from tests.support import get_physical_plan

# The operators' output and intermediate column names, plus some names that need quoting.
CONFLICTING_COLUMNS = """
    Score spans clauses sketch lang_pred size target copies token_ids decoded fingerprint
    component_id row id doc hash digest node root count label example draw weight seed a.b c`d
""".split()


def make_labels(docs):
    return labels(docs.sparkSession, [0, 1, None, 1, 0, 1])


def encode_and_decode(docs):
    codec = queries.compile_codec(docs)
    return codec.decode(codec.encode(docs))


# Operator name -> (transform, columns it adds or overwrites).
OPERATORS = {
    "quality": (
        lambda docs: QualityClassifier.fit(docs, make_labels(docs)).score(docs),
        ["score"],
    ),
    "personal data": (pii.find_personal_data, ["spans"]),
    "masking": (pii.mask_personal_data, []),
    "toxicity": (
        lambda docs: ToxicityScorer.fit(docs, make_labels(docs)).score(docs),
        ["clauses", "score"],
    ),
    "fingerprints": (fingerprints.with_sketches, ["sketch"]),
    "language": (
        lambda docs: LanguageIdentifier.fit(docs).identify(docs),
        ["lang_pred", "score"],
    ),
    "mixing": (
        lambda docs: queries.plan_source_mix(docs).assign(docs),
        ["size", "source_size", "target", "copies"],
    ),
    "tokens": (encode_and_decode, ["token_ids", "decoded"]),
    "near duplicates": (simhash.drop_near_duplicates, []),
    "repeated passages": (repeats.cut_repeated_passages, ["text"]),
}


@pytest.fixture(scope="module", params=[2, 0], ids=["odd rows twice", "no rows"])
def docs(spark, request):
    rows = [
        (doc_id, text, "north", "web", 3) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None,) * 5,
        (None, prose(1), None, None, None),
        (1, prose(1), "south", None, -1),
    ]
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return create_small_table(spark, rows * request.param, DOCUMENTS_SCHEMA).select(
        "*", *extra_columns
    )


@pytest.fixture(scope="module")
def results(docs):
    """Apply all operators to the same input concurrently, since none saturates the cores alone."""

    def run_operator(operator):
        return operator(docs).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_operator, operator)
            for name, (operator, _) in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(docs, results, name):
    result, (_, added_columns) = results[name].result(), OPERATORS[name]
    passthrough_columns = [
        column for column in docs.columns if column.lower() not in added_columns
    ]
    assert sorted(result.column_names) == sorted([*passthrough_columns, *added_columns])
    output_counts, input_counts = (
        Counter(
            tuple(row.values()) for row in table.select(passthrough_columns).to_pylist()
        )
        for table in (result, docs.toArrow())
    )
    if name == "near duplicates":
        assert output_counts <= Counter(set(input_counts)) and len(output_counts) == (
            7 if input_counts else 0
        )
    else:
        assert output_counts == input_counts
    assert not any(
        result[column].null_count for column in added_columns if column != "text"
    )


@pytest.mark.parametrize("name", ["personal data", "masking", "fingerprints", "mixing"])
def test_native_operators_avoid_python_udfs_and_shuffles(spark, small_dir, name):
    plan = get_physical_plan(
        OPERATORS[name][0](queries.read_documents(spark, small_dir))
    )
    assert not re.search(r"Python|Arrow|Pandas|\bExchange", plan)
