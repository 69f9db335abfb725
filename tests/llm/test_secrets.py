import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array, xxhash64

from courtside.llm import secrets
from courtside.llm.secrets import (
    find_candidates,
    classify_findings,
    scan_secrets,
    train_secret_forest,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, uses_python_udf
from tests.rows import make_df, values

# All credentials in this module are fake.
TOKEN = "q7Hx2LmZ9vRt4KpW8sNc3YbD"
FINDINGS_SCHEMA = "doc_id long, start long, candidate string, before string, after string, path string, is_secret boolean"


def make_findings(seed, count):
    rng = random.Random(seed)

    def make_token(alphabet=string.ascii_letters + string.digits):
        return "".join(rng.choices(alphabet, k=rng.randint(20, 44)))

    def make_identifier():
        return "get" + "".join(
            rng.sample(
                ["User", "Config", "Value", "From", "Cache", "Request", "Table"], 4
            )
        )

    def make_finding():
        return rng.choice(
            [
                (make_token(), 'api_key = "', '"', "src/app.py", True),
                (
                    make_token("0123456789abcdef"),
                    "token: ",
                    "",
                    "config/live.yaml",
                    True,
                ),
                (
                    make_token("0123456789abcdef"),
                    "fixed in commit ",
                    ".",
                    "config/live.yaml",
                    False,
                ),
                (make_token(), 'api_key = "', '"', "tests/test_app.py", False),
                (make_identifier(), "token = ", "()", "src/app.py", False),
                ("0" * rng.randint(20, 44), "token: ", "", "config/live.yaml", False),
            ]
        )

    return [(doc_id, 0, *make_finding()) for doc_id in range(count)]


@pytest.fixture(scope="module")
def forest(spark):
    rows_with_nulls = [
        (None, None, None, None, None, None, False),
        (0, 0, TOKEN, "", "", "", None),
    ]
    return train_secret_forest(
        make_df(spark, FINDINGS_SCHEMA, make_findings(1, 600) + rows_with_nulls * 2),
        max_rows=400,
        n_trees=9,
    )


def test_classifies_held_out_findings_accurately(spark, forest):
    held_out = make_findings(2, 300)
    predictions = classify_findings(
        make_df(spark, FINDINGS_SCHEMA, held_out), forest
    ).collect()
    assert (
        len(predictions) == 300
        and sum(row.is_secret == held_out[row.doc_id][-1] for row in predictions) >= 294
    )


def test_training_samples_lowest_hashes_regardless_of_partitioning(spark):
    labelled_df = make_df(spark, FINDINGS_SCHEMA, make_findings(4, 900)).drop(
        "doc_id", "start"
    )
    sample_df = labelled_df.distinct().orderBy(xxhash64(*labelled_df.columns)).limit(60)
    assert train_secret_forest(
        labelled_df.repartition(7), 60, n_trees=3
    ) == train_secret_forest(sample_df, n_trees=3)


def test_finds_candidates_with_offsets_and_context(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----"
    )
    filler = "antidisestablishment " * 50_000
    text = f"é😀 {TOKEN} and Password: 'hunter2!' at db://me:p4ss-w@host\n{pem_block} {filler}{TOKEN}"
    candidates = (
        find_candidates(
            create_documents_df(spark, [*EDGE_CASE_TEXTS, "z" * 200_000, text])
        )
        .orderBy("start")
        .collect()
    )
    assert [row.candidate for row in candidates] == [
        TOKEN,
        "hunter2!",
        "p4ss-w",
        pem_block,
        TOKEN,
    ]
    assert all(text.startswith(row.candidate, row.start) for row in candidates)
    assert (candidates[1].before, candidates[1].after) == (
        " and Password: '",
        "' at db://me:",
    )


def test_finds_candidates_across_assignment_syntaxes(spark):
    assignments = {
        'password  =  "%s"': "Tr0ub4dor&3",
        '"password" => "%s"': "Xk9#mQ2$vL",
        "$c['pwd']\t:= %s;": "s3same",
    }
    assignments["passphrase: '%s'"] = "correct horse, battery"
    docs_df = create_documents_df(
        spark, [template % value for template, value in assignments.items()]
    )
    assert values(find_candidates(docs_df), "doc_id", "candidate") == list(
        enumerate(assignments.values())
    )


def test_sql_votes_match_fitted_trees_and_ties_classify_as_secret(spark, monkeypatch):
    fitted_models = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[0],
    )
    rng = random.Random(5)
    noisy_df = make_df(
        spark,
        FINDINGS_SCHEMA,
        [(*row[:-1], rng.random() < 0.5) for row in make_findings(5, 80)],
    )
    predictions = values(
        classify_findings(noisy_df, train_secret_forest(noisy_df, n_trees=4)),
        "doc_id",
        "score",
        "is_secret",
    )
    trees = fitted_models[0].trees
    features = values(noisy_df, "doc_id", array(*secrets._build_features().values()))
    scores = [
        sum(tree.predict(Vectors.dense(row)) for tree in trees) / 4
        for _, row in features
    ]
    assert 0.5 in scores and predictions == [
        (doc_id, score, score >= 0.5) for doc_id, score in enumerate(scores)
    ]


def test_report_redacts_secrets_and_deduplicates_rows(spark, forest):
    text = f'api_key = "{TOKEN}"'
    rows = [
        *[(1, text, "src/app.py", "x")] * 2,
        (2, text, "tests/a.py", "x"),
        (None, text, None, "x"),
    ]
    report_df = scan_secrets(
        make_df(spark, "doc_id long, text string, file string, path string", rows),
        forest,
        "file",
    )
    assert [
        tuple(row) for row in report_df.drop("score").orderBy("doc_id").collect()
    ] == [
        (None, None, 11, 24, "q7Hx", True),
        (1, "src/app.py", 11, 24, "q7Hx", True),
        (2, "tests/a.py", 11, 24, "q7Hx", False),
    ]
    assert not uses_python_udf(report_df)


def test_handles_empty_input_and_single_class_training_data(spark, forest):
    assert scan_secrets(create_documents_df(spark, []), forest).collect() == []
    docs_df = create_documents_df(spark, [TOKEN])
    assert (
        scan_secrets(docs_df, train_secret_forest(make_df(spark, FINDINGS_SCHEMA, [])))
        .first()
        .is_secret
    )
    negatives_df = make_df(
        spark, FINDINGS_SCHEMA, [row for row in make_findings(3, 20) if not row[-1]]
    )
    assert (
        not scan_secrets(docs_df, train_secret_forest(negatives_df, n_trees=2))
        .first()
        .is_secret
    )
