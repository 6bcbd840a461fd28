import random

import pytest

import corpus_pipeline
from tapeloom.llm import queries
from tapeloom.llm.scratch import materialize_session_table, published_as, scratch_tables
from tapeloom.llm.tables import DOCUMENT_COLUMNS, load
from tapeloom.sources.store import list_folder
from tapeloom.workspace import get_checkpoint_root
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows
from tests.test_lost_work import losing_work


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = random.Random(19)
    texts = {doc_id: generate_text(rng, 100) for doc_id in range(200)}
    # The insult and the password are synthetic test data.
    toxic = {
        doc_id: f"{generate_text(rng, 40)} grumbat w1 grumbat w2 grumbat {generate_text(rng, 40)}"
        for doc_id in range(200, 230)
    }
    passage = " ".join(texts[0].split()[20:75])
    unique_prefix = generate_text(rng, 50)
    edge_cases = {300: None, 301: "", 302: generate_text(rng, 60_000), None: texts[2]}
    targets = {
        400: texts[1],
        401: apply_random_edits(rng, texts[1], 1),
        402: f"{unique_prefix} {passage} after",
        403: passage,
        404: "the password: made-up-for-a-test here",
    }
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in (texts | toxic | edge_cases | targets).items()
    ]
    labels = [(doc_id, None, int(doc_id in toxic)) for doc_id in range(225)]
    data_dir = write_corpus(tmp_path, documents=[*rows, rows[5]], labels=labels)

    deduplicated = (
        texts | edge_cases | {doc_id: targets[doc_id] for doc_id in (402, 403, 404)}
    )
    trimmed = texts | edge_cases | {402: f"{unique_prefix} after", 404: targets[404]}
    redacted = trimmed | {404: "the password: [SECRET] here"}
    expected_by_stage = [
        [*(texts | edge_cases | targets).items(), (5, texts[5])],
        deduplicated.items(),
        trimmed.items(),
        redacted.items(),
    ]
    docs_df = load(spark, data_dir, "documents")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize_session_table(
            stage(
                spark,
                with_conflicting_columns(docs_df, "masked", "n_removed"),
                data_dir,
            )
        )
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        assert_same_rows(
            docs_df,
            [(doc_id, text, None, "web", len(text or "")) for doc_id, text in expected],
        )

    packed_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        queries.document_pieces(with_conflicting_columns(docs_df)),
    )


def test_failed_job_resumes_after_last_completed_stage(
    spark, tiny, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, data_dir):
        return docs.filter("assert_true(doc_id is null, 'stopped') is null")

    def write_with_failing_stages(*stage_names):
        with monkeypatch.context() as patch:
            stages = [
                (name, failing_stage if name in stage_names else stage)
                for name, stage in corpus_pipeline.STAGES
            ]
            patch.setattr(corpus_pipeline, "STAGES", stages)
            return corpus_pipeline.write_sequences(spark, tiny, str(tmp_path))

    with pytest.raises(Exception, match="stopped"):
        write_with_failing_stages("substring_dedup")
    assert {path.name for path in tmp_path.iterdir()} == {
        "toxicity",
        "ngram_jaccard_join",
    }

    row_counts = write_with_failing_stages("toxicity", "ngram_jaccard_join")
    assert (
        row_counts["documents"]
        > row_counts["ngram_jaccard_join"]
        >= row_counts["secret_scan"]
        > row_counts["sequences"]
        > 0
    )
    redacted_df, sequences_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("secret_scan", "sequences")
    )
    pieces_df = sequences_df.selectExpr("ids", "inline(pieces)")
    unpacked_df = pieces_df.selectExpr(
        "doc_id", "piece", "substring(ids, 4 * offset + 1, 4 * length) AS ids"
    )
    assert sorted(unpacked_df.collect()) == sorted(
        queries.document_pieces(redacted_df).select(*unpacked_df.columns).collect()
    )


def test_publish_does_not_modify_existing_directory(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(OSError, match="could not publish"), published_as(
        spark, str(tmp_path), "taken"
    ) as staging_path:
        spark.range(1).write.parquet(staging_path)
    assert [path.name for path in tmp_path.rglob("*")] == ["taken"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write_corpus(tmp_path)).collect()


@pytest.mark.parametrize(
    "report",
    [
        queries.repeated_substrings,
        queries.language_model_scores,
        queries.near_duplicate_documents,
        queries.packed_pieces,
    ],
    ids=lambda report: report.__name__,
)
def test_recomputation_after_failure_gives_same_result(spark, small, report):
    expected = report(spark, small).toArrow()
    with losing_work(spark):
        recomputed = report(spark, small).toArrow()
    assert_same_rows(recomputed, expected, rtol=1e-7)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    initial_listing = list_folder(spark, get_checkpoint_root(spark))
    with scratch_tables(spark) as materialize:
        assert materialize(spark.range(3)).count() == 3
    assert list_folder(spark, get_checkpoint_root(spark)) == initial_listing
