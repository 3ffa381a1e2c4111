"""Test the per-region comparison of window composition with whole-file composition."""

from random import Random

from merloom.plans import composition, composition_sql
from tests import made_up
from tests.comparison import assert_matches_sql, plan


def test_window_composition_scan_uses_no_joins(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(composition, "_REGION_BITS", 11)
    rng = Random(7)
    sequences = [
        made_up.random_sequence(rng, 3000)
        + "n" * 4000
        + made_up.random_sequence(rng, 2500, "aacgté"),
        made_up.random_sequence(rng, 1000) + "n" * 1000,
        "n" * 3000,
    ]
    files = {
        file_id: made_up.wrapped(sequence) for file_id, sequence in enumerate(sequences)
    }
    data_dir = made_up.write(tmp_path, genome_lines=made_up.to_line_rows(files))
    result_df = composition.window_composition_scan(spark, data_dir)
    assert_matches_sql(result_df, composition_sql.WINDOW_COMPOSITION_SCAN, data_dir)
    assert "Join" not in plan(result_df)
