"""The statistical report over a collection."""

from pyspark.sql import DataFrame

from patchmine.analytics import overview, rankings, sizes, trends
from patchmine.plans.background import Background
from patchmine.schemas import Collection
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Snapshot, Store

HEADLINES = "headline_figures"


def write_report(tables: Collection, tree: DataFrame, target: Store) -> Snapshot:
    """Publish all report tables together. Of ``tree`` only the ``path`` column is read.

    Tables that rest on the same counts share one pass over the input.
    """
    draft = target.draft()

    def write_yearly_tables() -> None:
        draft.replace("yearly_report", trends.yearly_report(tree, tables.cve))
        years = draft.read("yearly_report")
        draft.replace(HEADLINES, overview.headline_figures(tables, tree, years))
        draft.replace("yearly_trend", trends.yearly_trend(years))
        draft.replace("series_trends", trends.series_trends(years))

    def write_word_count_tables() -> None:
        with Scratch(target.spark) as scratch:
            counts = scratch.stage(sizes.trimmed_word_frequencies(tables.hunks))
            draft.replace("word_count_summary", sizes.word_count_summary(counts))
            draft.replace(
                "word_count_distribution", sizes.word_count_distribution(counts)
            )

    def write(analysis, table: DataFrame) -> None:
        draft.replace(analysis.__name__, analysis(table))

    with Background(target.spark) as background:
        background.run(write_yearly_tables)
        background.run(write_word_count_tables)
        background.run(write, sizes.ratio_histogram, tables.hunks)
        background.run(write, sizes.hunk_length_histogram, tables.hunks)
        background.run(write, rankings.top_cwe_lists, tables.cve)
        background.run(write, rankings.top_patch_languages, tables.patches)
        background.run(write, rankings.top_hunk_languages, tables.hunks)
        background.run(write, rankings.top_repositories, tables.repository)
    return draft.publish()
