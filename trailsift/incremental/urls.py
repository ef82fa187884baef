"""State table for the append-only URL dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.skew import join_skewed
from trailsift.operators.urls import build_new_dictionary_entries
from trailsift.storage.scratch import materialize
from trailsift.storage.store import Batch, Table

DICTIONARY = Table("dictionary", "url string, url_id bigint, is_new boolean", ["url"])


def add_listed_urls(batch: Batch, site_list: DataFrame) -> None:
    """Add new entries from the site's URL list to the dictionary.

    Raises if the list maps a stored URL to a different ID, or reuses an ID generated by this store.
    """
    stored = batch.read(DICTIONARY)
    join_keys = ["url", "url_id"]
    new_entries = materialize(
        site_list.select(join_keys).join(stored.filter("NOT is_new"), join_keys, "anti")
    )
    if new_entries.isEmpty():
        return
    unmatched = new_entries.join(stored, join_keys, "anti")
    conflicts = unmatched.join(stored, "url", "semi").unionByName(
        join_skewed(
            unmatched, stored.filter("is_new").select("url_id"), ["url_id"], "semi"
        )
    )
    if conflict := conflicts.orderBy(join_keys).first():
        raise ValueError(
            f"the site's entry '{conflict.url_id} {conflict.url}' clashes with a stored one for the same "
            "URL or ID; correct the list or build a new store"
        )
    batch.append(DICTIONARY, new_entries.withColumn("is_new", F.lit(False)))


def add_requested_urls(batch: Batch, requests: DataFrame) -> None:
    """Assign IDs to requested URLs that are not yet in the dictionary."""
    entries = build_new_dictionary_entries(requests, batch.read(DICTIONARY))
    batch.append(DICTIONARY, entries.withColumn("is_new", F.lit(True)))
