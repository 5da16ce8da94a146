"""Test that task memory outside the JVM heap stays small and doesn't accumulate across operators."""

from factorloom.llm import tokenizing
from factorloom.llm.stages import PACKING_TOKENIZER
from factorloom.llm.tasks import map_batches
from tests.conftest import configured


def _measure_max_batch_size(spark) -> int:
    texts_df = spark.range(0, 4_000, 1, 1).selectExpr("repeat('a', 5000) AS text")
    sizes_df = map_batches(
        texts_df,
        lambda batches: ({"size": [batch.nbytes]} for batch in batches),
        "size long",
    )
    max_bytes, total_bytes = sizes_df.selectExpr("max(size)", "sum(size)").first()
    assert total_bytes >= 20_000_000
    return max_bytes


def test_arrow_batches_stay_under_4_mib_by_default(spark):
    assert _measure_max_batch_size(spark) < 4 << 20


def test_respects_batch_size_configured_on_session(spark):
    with configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 8_000_000}):
        assert 8_000_000 <= _measure_max_batch_size(spark) < 8_100_000


def test_worker_caches_tokenizer_only_while_tasks_use_it(spark, monkeypatch):
    df = spark.range(1)
    tokenizer = tokenizing.TokenizerFile.read(PACKING_TOKENIZER)
    # Run tasks in this process to simulate a single worker that is reused for every task.
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda self, task, schema: list(task(iter(())))
    )

    def get_cache_size_after(task_fn) -> int:
        map_batches(df, lambda batches: [{"ids": task_fn()}], "ids binary")
        return tokenizing._get_encoder.cache_info().currsize

    assert [
        get_cache_size_after(lambda: tokenizer.encode(["a word"])) for _ in range(2)
    ] == [1, 1]
    assert get_cache_size_after(lambda: [b""]) == 0
