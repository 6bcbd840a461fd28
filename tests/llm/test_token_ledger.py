from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapeloom.llm import queries
from tapeloom.llm.tables import load
from tapeloom.llm.token_ids import vocabulary_path
from tapeloom.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    count_words,
    deletion_delta,
    update_delta,
)
from tapeloom.streaming.inbox import Inbox, await_all
from tests.llm.corpora import with_conflicting_columns, words_of
from tests.support import assert_same_rows, read


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def counts(table):
    def build_counts(*rows):
        docs_df = with_conflicting_columns(
            table(rows, "source string, lang string, text string"),
            "tokenizer",
            "n_tokens",
            "counts",
        )
        return count_tokens(docs_df, {"v1": count_words})

    return build_counts


def test_totals_reflect_inserts_deletes_and_updates(ledger, counts):
    draft = ("web", None, "a b")
    spam = ("ads", "en", "buy")
    ledger.commit(
        counts(
            draft,
            spam,
            spam,
            ("web", "en", None),
            ("web", "en", ""),
            (None, "de", "ä " * 500_000),
        ),
        1,
    )
    ledger.commit(deletion_delta(counts(spam, spam)), 2)
    ledger.commit(update_delta(counts(draft), counts(("web", "en", "a b c"))), 3)
    assert_same_rows(
        ledger.totals(),
        [("web", "en", "v1", 3, 3, 5), (None, "de", "v1", 1, 500_000, 1_500_000)],
    )
    assert ledger.totals(as_of=1).filter("source = 'ads'").first().n_docs == 2


def test_commit_is_idempotent_per_batch_id(spark, ledger, counts, tmp_path):
    batch_df = counts(("web", "en", "a b"))
    assert [ledger.commit(batch_df, batch_id) for batch_id in (7, "early", 7)] == [
        True,
        True,
        False,
    ]
    assert not TokenLedger(spark, str(tmp_path / "ledger")).commit(batch_df, "early")
    assert ledger.batches() == ["7", "early"]
    assert_same_rows(ledger.totals(), [("web", "en", "v1", 2, 4, 6)])


def test_failed_or_invalid_batch_is_not_committed_and_can_be_retried(
    ledger, counts, tmp_path
):
    batch_df = counts(("web", "en", "a b"))
    with pytest.raises(Exception, match="lost"):
        ledger.commit(
            batch_df.withColumn("n_tokens", F.raise_error("lost").cast("long")), 1
        )
    with pytest.raises(ValueError, match="takes back more"):
        ledger.commit(deletion_delta(batch_df), 1)
    with pytest.raises(ValueError, match="batch id"):
        ledger.commit(batch_df, "../elsewhere")
    assert not list((tmp_path / "ledger").glob("[0-9]*"))
    assert ledger.commit(batch_df, 1) and ledger.totals().count() == 1


def test_handles_empty_ledger_and_empty_batch(ledger, counts):
    assert not ledger.totals().collect()
    assert ledger.commit(counts(), 1) and not ledger.commit(counts(), 1)
    assert not ledger.totals().collect() and not ledger.report().collect()


def test_report_distinguishes_subtotals_from_null_keys(ledger, counts):
    ledger.commit(counts(("web", "en", "a"), (None, "en", "a b")), 1)
    report_df = (
        ledger.report().filter("all_langs").select("source", "all_sources", "n_tokens")
    )
    assert_same_rows(report_df, [("web", False, 1), (None, False, 2), (None, True, 3)])


def test_replayed_micro_batch_is_counted_once(spark, ledger, tmp_path):
    (tmp_path / "inbox").mkdir()
    inbox = Inbox(str(tmp_path / "inbox"))
    for i in range(2):
        pq.write_table(
            pa.table({"source": ["web"], "lang": ["en"], "text": ["a b"]}),
            tmp_path / f"inbox/{i}.parquet",
        )
        writer = inbox.read(
            spark, "source string, lang string, text string"
        ).writeStream.foreachBatch(
            lambda batch_df, batch_id: ledger.commit(
                count_tokens(batch_df, {"v1": count_words}), batch_id
            )
        )
        await_all(inbox.start(writer, str(tmp_path), "tokens"))
        for commit_file in (tmp_path / "progress/tokens/commits").iterdir():
            commit_file.unlink()
    assert_same_rows(ledger.totals(), [("web", "en", "v1", 2, 4, 6)])


def test_totals_match_reference_counts_per_tokenizer(spark, tiny, ledger):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    expected = Counter()
    for doc in read(tiny, "documents").itertuples():
        expected[doc.source, doc.lang, "whitespace"] += len(words_of(doc.text))
        expected[doc.source, doc.lang, "word_bpe_49k"] += len(
            tokenizer.encode(doc.text, add_special_tokens=False)
        )
    ledger.commit(
        count_tokens(load(spark, tiny, "documents"), queries.token_counters(spark)),
        "crawl",
    )
    assert_same_rows(
        ledger.totals().drop("n_docs", "n_bytes"),
        [(*key, total) for key, total in expected.items()],
    )
