from cryoledger.cli import main
from cryoledger.llm.__main__ import CORPUS_JOBS
from cryoledger.llm.token_files import read_token_files
from tests.llm.corpus import make_documents


def test_job_accepts_output_directory_and_vocabulary_options(
    spark, tmp_path, vocabularies
):
    make_documents(spark, [(1, "Two WORDS")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    options = [
        "--files",
        f"{tmp_path}/ids",
        "--vocabulary",
        f"{vocabularies}/word_bpe_49k.json",
    ]
    assert (
        main(["export_token_ids", "--data", str(tmp_path), *options], CORPUS_JOBS) == 0
    )
    assert read_token_files(spark, f"{tmp_path}/ids").first().n_tokens == 3
