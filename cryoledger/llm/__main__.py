"""CLI entry point for the corpus jobs: ``python -m cryoledger.llm JOB --data DIR ...``."""

import sys

from cryoledger.cli import main
from cryoledger.llm.chat import chat_examples
from cryoledger.llm.decontamination import contamination_report
from cryoledger.llm.jaccard import near_copy_groups
from cryoledger.llm.mixing import source_mix
from cryoledger.llm.quality import document_quality
from cryoledger.llm.secrets import secret_report
from cryoledger.llm.sharding import shard_documents
from cryoledger.llm.token_counts import token_lengths
from cryoledger.llm.token_files import export_token_ids
from cryoledger.llm.warc import archive_pages

CORPUS_JOBS = {
    job.__name__: job
    for job in (
        archive_pages,
        document_quality,
        secret_report,
        near_copy_groups,
        contamination_report,
        source_mix,
        shard_documents,
        chat_examples,
        token_lengths,
        export_token_ids,
    )
}

if __name__ == "__main__":
    sys.exit(main(jobs=CORPUS_JOBS))
