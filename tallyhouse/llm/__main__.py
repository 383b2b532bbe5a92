"""Run a job on a corpus directory: ``python -m tallyhouse.llm JOB SOURCE [options]``."""

from collections.abc import Sequence

from tallyhouse import cli
from tallyhouse.llm.bpe import bpe_round_trip
from tallyhouse.llm.decontamination import benchmark_contamination
from tallyhouse.llm.exact_repeats import exact_repeat_report
from tallyhouse.llm.jaccard_join import near_duplicate_components
from tallyhouse.llm.main_text import page_articles
from tallyhouse.llm.quality import document_quality
from tallyhouse.llm.resharding import balanced_shards
from tallyhouse.llm.substring_dedup import deduplicate_passages
from tallyhouse.llm.suffix_tree import language_model_scores

JOBS = (
    page_articles,
    document_quality,
    near_duplicate_components,
    deduplicate_passages,
    exact_repeat_report,
    benchmark_contamination,
    language_model_scores,
    bpe_round_trip,
    balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, {job.__name__: job for job in JOBS}, "tallyhouse.llm")


if __name__ == "__main__":
    main()
