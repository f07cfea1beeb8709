"""Users' block requests, model answers and service labels, by rules and hand-worked rows."""

from __future__ import annotations
from flowcut.operators.features import records_from_table
from flowcut.operators.scoring import failed_blocks, score_answers
from flowcut.plans import model_jobs
from flowcut.plans.label_jobs import update_labels
from flowcut.plans.tables import table


def test_answers_score_by_exact_labels(spark):
    # Truth and answers are made up for the test.
    truth = '{"1":{"proto":"DNS","cat":"Network"},"1":{"proto":"TLS","cat":"Web"},"2":{"proto":"TLS","cat":"Web"}}'
    answers = [
        '{"1":{"proto":"DNS","cat":"Network"},"1":{"proto":"tls","cat":"Web"},"2":"TLS","9":{"proto":"TLS"}}',
        ' {"2" : {"proto":"TLS"}}',
        '[["2", {"proto":"TLS"}]]', '["ab"]', '{"2":[1]}', 'The labels: {"2":{"proto":"TLS"}}', '{"2":{"proto":"TL', "7", "[" * 5000, None,
    ]
    blocks = spark.createDataFrame([("c", n, truth) for n in range(len(answers) + 1)], "capture string, block_id long, truth_json string")
    given = [*[("c", n, a) for n, a in enumerate(answers)], ("c", 99, answers[0])]
    scored = score_answers(blocks, spark.createDataFrame(given, "capture string, block_id long, answer_json string"))
    got = {r["proto"]: (r["flows"], r["answered"], r["proto_correct"], r["cat_correct"]) for r in scored.collect()}
    assert got == {"DNS": (11, 1, 1, 1), "TLS": (22, 2, 1, 1)}


def test_labels_keep_user_entries_and_learn_the_rest(spark):
    labels = spark.createDataFrame(
        [("a", 1, "TCP", "Own", None, None, None), ("b", 2, "UDP", None, None, "", 0)],
        "dest_ip string, dst_port int, proto string, app_proto string, category string, hostname string, encrypted int",
    )
    rows = [("a", 1, "TCP", ("X", "Web", "h2", 1)), ("a", 1, "TCP", ("X", "Web", "h1", 10)), ("a", 1, "TCP", ("X", None, None, 9)),
            ("a", 1, "TCP", ("X", None, None, 10)), ("n", 3, "tcp", None), (None, 3, "TCP", ("X", "Web", "h", 1))]
    ddl = ("src_ip string, dest_ip string, dst_port long, proto string, "
           "ndpi struct<proto: string, category: string, hostname: string, encrypted: bigint>")
    flows = spark.createDataFrame([("s", *row) for row in rows], ddl)
    once = update_labels(labels, flows)
    assert sorted(map(tuple, once.collect())) == [
        ("a", 1, "TCP", "Own", "Web", "h1", 10, 4), ("b", 2, "UDP", None, None, "", 0, 0), ("n", 3, "tcp", None, None, None, None, 1),
    ]
    assert sorted(map(tuple, update_labels(once, flows).collect())) == sorted(map(tuple, once.collect()))


def test_blocks_without_a_full_answer_are_found(spark):
    # Truth and answers are made up for the test.
    label = '{"proto":"TLS","cat":""}'
    truth = f'{{"1":{label},"1":{label},"2":{label}}}'
    answers = {
        0: truth, 1: f'{{"1":{label},"2":{label}}}', 2: f'{{"2":{label},"1":{{"proto":"x"}},"1":{label}}}', 3: "{}", 4: "[1]", 5: None,
        6: f'{{"1":{label},"9":{label},"2":{label},"1":{{"proto":"wrong","cat":"wrong"}}}}', 99: "{}",
    }
    blocks = spark.createDataFrame(
        [("c", n, 3, f"[{n}]", truth) for n in range(8)], "capture string, block_id long, flow_count long, input_json string, truth_json string"
    )
    given = spark.createDataFrame([("c", n, a) for n, a in answers.items()], "capture string, block_id long, answer_json string")
    found = {r["block_id"]: (r["reason"], r["unanswered"], r["input_json"]) for r in failed_blocks(blocks, given).collect()}
    assert found == {
        1: ("incomplete", 1, "[1]"), 2: ("incomplete", 1, "[2]"), 3: ("incomplete", 3, "[3]"), 4: ("unusable", 3, "[4]"),
        5: ("missing", 3, "[5]"), 7: ("missing", 3, "[7]"),
    }


def test_blocks_to_ask_again_add_up_with_the_scores(spark, small_dir):
    failed = model_jobs.reask_failed_blocks(spark, small_dir).collect()
    flows = table(spark, small_dir, "flows").where("src_ip is not null").count()
    answered = sum(r["answered"] for r in model_jobs.score_model_answers(spark, small_dir).collect())
    # Scores also count an entry with one label as answered.
    assert 0 < flows - answered <= sum(r["unanswered"] for r in failed)
    assert all(r["unanswered"] == r["flow_count"] for r in failed if r["reason"] != "incomplete")
