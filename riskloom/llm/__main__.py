"""Entry point for ``python -m riskloom.llm``. This file can also be passed to ``spark-submit``."""

from riskloom.cli import main
from riskloom.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.near_duplicate_components,
        jobs.exact_duplicate_groups,
        jobs.document_token_counts,
        jobs.toxicity_scores,
        jobs.language_model_scores,
        jobs.bpe_round_trip,
        jobs.nearest_embeddings,
        jobs.packed_documents,
        jobs.training_sequences,
    )
}

if __name__ == "__main__":
    main(offered=JOBS)
