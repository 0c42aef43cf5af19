"""CLI entry point for the corpus jobs: ``python -m tillwise.llm JOB INPUT_FOLDER --out-dir FOLDER [job options]``."""

from tillwise.__main__ import main
from tillwise.llm import (
    clustering,
    compliance,
    decontamination,
    duplicates,
    embedding_duplicates,
    extraction,
    quality,
    spelling,
    training_examples,
)

JOBS = [
    extraction.main_texts,
    compliance.url_verdicts,
    compliance.license_findings,
    compliance.personal_data_report,
    quality.quality_scores,
    duplicates.exact_duplicates,
    duplicates.near_duplicates,
    embedding_duplicates.embedding_duplicates,
    clustering.embedding_clusters,
    spelling.spelling_variants,
    decontamination.benchmark_leaks,
    training_examples.chat_examples,
    training_examples.packed_documents,
]

if __name__ == "__main__":
    main(jobs=JOBS)
