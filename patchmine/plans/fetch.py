"""Fetch the texts of cited commits into a dedicated table before parsing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from patchmine.operators.diffs import extract_message_and_diff
from patchmine.schemas import COMMIT_TEXT, COMMIT_TEXT_SCHEMA
from patchmine.sources.key_filters import KeyFilter
from patchmine.sources.responses import ResponseSource, decode_responses
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Store
from patchmine.sources.tables import filter_by_keys

# Takes distinct commit URLs and returns ``url``, ``message`` and ``diff`` for those it can resolve.
CommitTextProvider = Callable[[DataFrame], DataFrame]


def make_table_text_provider(commit_text: DataFrame) -> CommitTextProvider:
    """Return a provider that looks up commits in a table of previously fetched texts."""
    return lambda urls: filter_by_keys(extract_message_and_diff(commit_text), urls)


def make_fetching_text_provider(
    cache: Store, source: ResponseSource, waves: int = 1
) -> CommitTextProvider:
    """Return a provider that fetches commits on demand into ``cache``, which must not be the collection's target store."""

    def get_commit_texts(urls: DataFrame) -> DataFrame:
        cached_texts = fetch_commits(cache, urls, source, waves=waves)
        return make_table_text_provider(
            cached_texts.filter(KeyFilter.of(urls).condition())
        )(urls)

    return get_commit_texts


def fetch_commits(
    store: Store,
    links: DataFrame,
    source: ResponseSource,
    known: DataFrame | None = None,
    waves: int = 1,
    retry_failed: bool = False,
    anew: bool = False,
) -> DataFrame:
    """Fetch each ``url`` in ``links`` that is in neither the store nor ``known``, and return all stored commit texts.

    URLs are fetched in ``waves`` batches, each published on completion, so a restart repeats at most one batch.
    Failures are stored alongside successes and are retried only with ``retry_failed``. With ``anew``,
    requested URLs that are already in the store are refetched and overwritten.
    """
    draft = store.draft()
    if COMMIT_TEXT not in draft:
        draft.declare(COMMIT_TEXT, StructType.fromDDL(COMMIT_TEXT_SCHEMA))
        draft.publish()

    with Scratch(store.spark) as scratch:
        requested_urls = scratch.stage(links.select("url").distinct())
        key_filter = KeyFilter.of(requested_urls)
        stored_texts = draft.search(COMMIT_TEXT, key_filter).filter(lit(not anew))
        skip_urls = (
            stored_texts.filter(col("error").isNull()) if retry_failed else stored_texts
        ).select("url")
        if known is not None:
            skip_urls = skip_urls.union(
                known.select("url").filter(key_filter.condition())
            )
        # Semi join first: an anti join cannot broadcast its left side, so it would shuffle every stored URL for a few new ones.
        skip_urls = skip_urls.join(requested_urls, "url", "left_semi")
        pending_urls, pending_count = scratch.stage_and_count(
            requested_urls.join(skip_urls, "url", "left_anti")
        )
        waves = min(waves, pending_count)
        for wave in range(waves):
            urls = pending_urls.filter(pmod(xxhash64("url"), lit(waves)) == wave)
            draft = store.draft()
            fetched_count = draft.merge(
                COMMIT_TEXT,
                decode_responses(source(urls)),
                urls if retry_failed or anew else None,
            )
            draft.publish(fetched=fetched_count, wave=wave + 1, waves=waves)
    return store.read(COMMIT_TEXT)
