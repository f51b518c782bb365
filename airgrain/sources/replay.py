"""Send keyed lookups to stored responses instead of the service.

This repeats a crawl offline, for example to find out how a new rate or retry
rule would have fared. Each crawled state carries the city list that is stored
for it, and whether the service refused it at first; the fetch below answers
from these, so refused requests are sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrain.sources.places import crawl_places
from airgrain.sources.rest import rest_lookup


def replay_factory():
    refused = set()

    def replay(path: str, params: dict) -> tuple[int, str | None]:
        key = params["country"], params["state"]
        if params["refused"] and key not in refused:
            refused.add(key)
            return 429, None
        return (404, None) if params["stored"] is None else (200, params["stored"])

    return replay


def replay_city_lookups(responses: DataFrame) -> DataFrame:
    """Look up the cities of every crawled state; ``responses`` are the stored ones of the place hierarchy."""
    good = F.col("status") == 200
    stored = responses.where(F.col("level") == "cities").groupBy("country", "state").agg(
        F.max(F.when(good, F.struct("fetched_at", "response_id", "body")))["body"].alias("stored"),
        F.max(F.col("status") == 429).alias("refused"),
    )
    states = crawl_places(responses)["states"].join(stored, ["country", "state"], "left")
    names = ["country", "state", "stored", "refused"]
    found = rest_lookup(states, "cities", {n: n for n in names}, replay_factory(), rate=1000.0, tasks=4, retries=2, backoff=0.0)
    return found.drop("stored", "refused")
