"""End-to-end tests for the file-based jobs, run through the CLI. The malformed input lines are synthetic."""

import csv

import pytest

from corater import cli
from corater.jobs import loading
from corater.plans import inputs_sql
from corater.plans.common_sql import BUSINESS_PROFILES_CTE, DELIVERED_LINES_CTE
from corater.plans.inputs import read_profiles
from corater.session import run_concurrently
from tests.odd_tables import make_tables
from tests.support import assert_matches_sql, assert_rows_equal, read_csv_lines, run_sql

INPUT_FILES = {
    "train.csv": [
        "user_id,business_id,stars",
        *("u1,b1,5", "u2,b1,3", "u3,b1,1", "u1,b1,3"),
        *("u1,b2,1", "u2,b2,1", "u3,b2,4"),
        "user_id,business_id,stars",
        *(
            "u1,b10,2",
            "u2,b10,2",
            "u4,b10,2",
            "u8,b4,4",
            "u8,b3,n/a",
            "u7,b3,5",
            "u6,b3,4",
        ),
    ],
    "requests.csv": ["user_id,business_id", "u9,b3", "u4,b1", ",", "u4,b1", "u3,b99"],
    "user.json": [
        '{"user_id":"u1","review_count":9,"average_stars":3.1}',
        '{"user_id":"u4","review',
    ],
    "business.json": ['{"business_id":"b3","stars":4.5,"review_count":2}', "[]"],
}
EXPECTED_NEIGHBOUR_PREDICTIONS = [
    ("u9", "b3", 4.5),
    ("u4", "b1", 2.0),
    ("", "", 3.75),
    ("u4", "b1", 2.0),
    ("u3", "b99", 2.5),
]


@pytest.fixture
def folder(tmp_path):
    for name, lines in INPUT_FILES.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    return tmp_path


def run(*args) -> None:
    cli.main([str(arg) for arg in args])


def read_predictions(path) -> list[tuple]:
    header, *lines = read_csv_lines(path)
    assert header == "user_id, business_id, prediction"
    return [
        (user, business, float(value)) for user, business, value in csv.reader(lines)
    ]


def test_similar_pairs_output_is_sorted_and_overwritten_on_rerun(spark, folder):
    header = "business_id_1, business_id_2, similarity"
    run("similar", folder / "train.csv", folder / "out")
    assert read_csv_lines(folder / "out") == [
        header,
        "b1,b10,0.5",
        "b1,b2,1.0",
        "b10,b2,0.5",
    ]

    run(
        "similar",
        folder / "train.csv",
        folder / "out",
        "--threshold",
        0.9,
        "--single-file",
    )
    assert (folder / "out").read_text().splitlines() == [header, "b1,b2,1.0"]


def test_hybrid_output_is_weighted_average_of_cf_and_model(spark, folder):
    (folder / "train.csv").rename(folder / "reviews.csv")
    run_concurrently(
        spark,
        lambda: run(
            "item-cf", folder / "reviews.csv", folder / "requests.csv", folder / "cf"
        ),
        lambda: run(
            "model",
            folder,
            folder / "requests.csv",
            folder / "model",
            "--ratings",
            "reviews.csv",
        ),
        lambda: run(
            "hybrid",
            folder,
            folder / "requests.csv",
            folder / "hybrid",
            "--ratings",
            "reviews.csv",
        ),
    )
    cf_rows, model_rows, hybrid_rows = (
        read_predictions(folder / name) for name in ("cf", "model", "hybrid")
    )
    assert cf_rows == EXPECTED_NEIGHBOUR_PREDICTIONS
    # Starting from the global mean, each tree removes 0.15 * 2 / (2 + 1) of the residual to the mean of b3's two ratings.
    assert model_rows[0] == ("u9", "b3", pytest.approx(4.5 - (4.5 - 37 / 13) * 0.9**50))
    row_pairs = zip(cf_rows, model_rows, strict=True)
    assert hybrid_rows == [
        (*cf[:2], pytest.approx(0.1 * cf[2] + 0.9 * model[2]))
        for cf, model in row_pairs
    ]


def test_preserves_whitespace_in_unquoted_ids(spark, tmp_path):
    (tmp_path / "train.csv").write_bytes(
        b"user,business,stars\r\n u1,b1,1\r\nu1,b2,5\r\nu2,b2 ,2\r\n"
    )
    (tmp_path / "requests.csv").write_bytes(
        b"user,business\r\n u1,new\r\nu1,new\r\nnew,b2 \r\nnew,b2"
    )
    run("item-cf", tmp_path / "train.csv", tmp_path / "requests.csv", tmp_path / "out")
    expected = [
        (" u1", "new", 1.0),
        ("u1", "new", 5.0),
        ("new", "b2 ", 2.0),
        ("new", "b2", 5.0),
    ]
    assert read_predictions(tmp_path / "out") == expected


def test_evaluation_counts_each_ground_truth_rating_once(spark, tmp_path):
    (tmp_path / "guess.csv").write_text(
        "user_id, business_id, prediction\nu,a,4\nu,a,4\nu,b,1\nu,c,NaN\nv,a,3\n"
    )
    (tmp_path / "truth.csv").write_text(
        "user,business,stars\nu,a,4\nu,b,3\nu,c,5\nu,d,5\nv,a,\n"
    )
    run("evaluate", tmp_path / "guess.csv", tmp_path / "truth.csv", tmp_path / "report")
    assert read_csv_lines(tmp_path / "report") == [
        "n,n_unanswered,rmse,mae,n_off_by_1,n_off_by_2,n_off_by_3,n_off_by_4",
        f"2,2,{2**0.5},1.0,1,1,0,0",
    ]


@pytest.mark.parametrize("command", ["model", "hybrid", "delivery"])
def test_missing_input_fails_before_writing_output(spark, folder, command):
    (folder / "user.json").unlink()
    with pytest.raises(FileNotFoundError, match="user.json"):
        run(command, folder, folder / "requests.csv", folder / "out")
    assert not list(folder.glob("out*"))


def test_rejects_input_path_as_output(spark, folder):
    with pytest.raises(ValueError, match="both an input and the output"):
        run("similar", folder / "train.csv", f"file:{folder}/train.csv")


@pytest.mark.parametrize(
    ("command", "table", "sql"),
    [
        (
            "load-ratings",
            "rating_lines",
            f"WITH {DELIVERED_LINES_CTE} FROM delivered_lines WHERE status = 'ok'",
        ),
        (
            "load-businesses",
            "business_lines",
            f"WITH {BUSINESS_PROFILES_CTE} FROM business_profiles",
        ),
    ],
    ids=["ratings", "businesses"],
)
def test_load_writes_table_and_quarantines_invalid_lines_with_line_numbers(
    spark, odd_dir, tmp_path, command, table, sql
):
    lines = [line for _, line in sorted(make_tables()[table])]
    (tmp_path / "raw.txt").write_bytes("".join(f"{line}\n" for line in lines).encode())

    run(command, tmp_path / "raw.txt", tmp_path / "loaded")

    loaded_df = loading.read_load_output(spark, str(tmp_path / "loaded")).drop(
        "line_no"
    )
    assert_rows_equal(loaded_df, run_sql(odd_dir, sql).select(loaded_df.columns))
    quarantined_rows = loading.read_load_output(
        spark, str(tmp_path / "loaded"), "quarantine"
    ).collect()
    assert quarantined_rows
    assert all(row.line == lines[row.line_no - 1] for row in quarantined_rows)


def test_query_command_writes_result_and_persisted_tables(spark, odd_dir, tmp_path):
    run("query", "encode_ratings", odd_dir, tmp_path)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/encode_ratings"),
        odd_dir,
        inputs_sql.ENCODED_RATINGS,
    )
    assert (
        "string" not in dict(spark.read.parquet(f"{tmp_path}/matrix").dtypes).values()
    )


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    help_text = capsys.readouterr().out
    assert "similarity_threshold_sweep" in help_text
    assert "read_profiles" not in help_text
