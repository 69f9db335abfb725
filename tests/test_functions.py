"""Edge case tests for column expressions."""

from datetime import date

from pyspark.sql.functions import col

from courtside.functions import clock, keys, tallies
from tests.rows import make_df, values


def evaluate_expression(spark, expression, data_type, inputs):
    return dict(
        make_df(spark, f"x {data_type}", [(value,) for value in inputs])
        .select("x", expression("x"))
        .collect()
    )


def test_clock_seconds_accepts_only_ascii_mm_ss(spark):
    expected = {"10:00": 600, "00:07": 7, "99:99": 6039}
    expected |= dict.fromkeys(["9:30", "00:05.3", "05:00\n", "٠٥:٠٠", "", None])
    assert (
        evaluate_expression(spark, clock.clock_seconds, "string", expected) == expected
    )


def test_durations_are_floored_and_unpadded(spark):
    expected = {605: "10:5", 0: "0:0", 2400: "40:0", -30: "-1:30", None: None}
    assert (
        evaluate_expression(spark, clock.format_duration, "long", expected) == expected
    )


def test_game_date_accepts_only_valid_dot_separated_dates(spark):
    expected = {"2024.02.29 (목)": date(2024, 2, 29)}
    expected |= dict.fromkeys(["2023.02.29", "2023-01-05", "2023.1.5", "", None])
    assert evaluate_expression(spark, keys.game_date, "string", expected) == expected


def test_derives_season_and_block_from_game_key(spark):
    assert evaluate_expression(
        spark, keys.season_key, "string", ["S1N270", "12", "S"]
    ) == {"S1N270": "S1N", "12": "", "S": "S"}
    assert evaluate_expression(
        spark, keys.game_block, "string", ["S1N7", "S1N12345"]
    ) == {"S1N7": "S1N", "S1N12345": "S1N12"}


def test_counts_distinct_plays_at_boundary_seq_values(spark):
    seq_numbers = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    plays_df = make_df(spark, "seq long", [(seq,) for seq in seq_numbers * 3])
    counts_df = plays_df.groupBy(tallies.seq_block()).agg(
        tallies.count_distinct_plays_if(col("seq") != 0).alias("n")
    )
    assert sum(values(counts_df, "n")) == len(seq_numbers) - 1
