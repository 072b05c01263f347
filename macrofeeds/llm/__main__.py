"""Run a corpus job from the command line: `python -m macrofeeds.llm JOB --data-dir DIR`."""

from macrofeeds.__main__ import main
from macrofeeds.llm.conversation_trie import shared_prefixes
from macrofeeds.llm.decontamination import contamination_report
from macrofeeds.llm.divergence import divergence_report
from macrofeeds.llm.jaccard import near_duplicate_components
from macrofeeds.llm.licenses import license_report
from macrofeeds.llm.packing import packed_pieces
from macrofeeds.llm.pii import pii_report
from macrofeeds.llm.quality import quality_scores
from macrofeeds.llm.secret_scan import secret_report
from macrofeeds.llm.simhash import fingerprint_classes
from macrofeeds.llm.token_files import token_file_digests
from macrofeeds.llm.top_k import nearest_embeddings
from macrofeeds.llm.toxicity import toxicity_scores

JOBS = (
    quality_scores,
    toxicity_scores,
    near_duplicate_components,
    contamination_report,
    license_report,
    secret_report,
    pii_report,
    token_file_digests,
    packed_pieces,
    nearest_embeddings,
    divergence_report,
    shared_prefixes,
    fingerprint_classes,
)

if __name__ == "__main__":
    main(available={job.__name__: job for job in JOBS})
