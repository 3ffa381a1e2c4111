"""What a cluster asks of the operators: retried tasks, no Python where none is promised."""

import os
from pathlib import Path

import pytest
from pyspark import TaskContext

from merloom.llm import jobs, token_shards, warc
from merloom.llm.__main__ import main
from merloom.llm.tokenizer import resolve_tokenizer_path
from tests.llm.made_up import to_multiset, make_dataframe, prose

ROWS = [(number, prose(200, number % 7)) for number in range(40)]


def fail_first_attempts(monkeypatch, module) -> None:
    """Make every task that writes a file fail once, just after it has finished its first."""
    create = module.create_file

    class Failing:
        def __init__(self, uri):
            self.inner = create(uri)

        def __enter__(self):
            return self.inner.__enter__()

        def __exit__(self, *error):
            self.inner.__exit__(*error)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    monkeypatch.setattr(module, "create_file", Failing)


def test_retried_tasks_leave_each_token_once(spark, tmp_path, monkeypatch):
    def export(name: str):
        folder = str(tmp_path / name)
        tokenizer = resolve_tokenizer_path("word_bpe_49k.json")
        token_shards.write_token_shards(
            make_dataframe(spark, ROWS), folder, tokenizer, 2, 2000
        )
        found = token_shards.read_token_shards(spark, folder).collect()
        return sorted(os.listdir(folder)), to_multiset(found)

    undisturbed = export("first")
    fail_first_attempts(monkeypatch, token_shards)
    assert export("second") == undisturbed


def test_retried_tasks_leave_each_record_once(spark, tmp_path, monkeypatch):
    fail_first_attempts(monkeypatch, warc)
    pages = make_dataframe(spark, ROWS).selectExpr(
        "doc_id AS page_id", "'a:b' AS url", "text AS html"
    )
    assert (
        sum(row.n_records for row in warc.write_warc(pages, str(tmp_path)).collect())
        == 40
    )
    found = warc.describe_archived_pages(warc.read_warc(spark, str(tmp_path)))
    assert to_multiset(found, "page_id") == to_multiset(zip(range(40)))


@pytest.mark.parametrize(
    "job", [jobs.quality_report, jobs.license_report, jobs.benchmark_overlap]
)
def test_built_in_functions_only(spark, sample_data, tmp_path, monkeypatch, job):
    def refuse(*_):
        raise AssertionError("Python code was sent to the executors")

    monkeypatch.setattr("pyspark.core.rdd._prepare_for_python_RDD", refuse)
    main([job.__name__, f"{sample_data}/sf0.001", str(tmp_path / "out")])
    assert list(Path(tmp_path / "out").glob("*.parquet"))
