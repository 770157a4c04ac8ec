"""Normalise repeated request columns into lookup tables with stable surrogate keys."""

from pyspark.sql import DataFrame

from civicdesk.operators.surrogates import SurrogateKey
from civicdesk.storage.versions import Draft

COMPLAINT = SurrogateKey("complaint_id", ("complaint_type", "descriptor"))
LOCATION = SurrogateKey(
    "location_id",
    ("incident_address", "street_name", "city", "borough", "latitude", "longitude"),
)


def normalise(
    draft: Draft, lookup: str, surrogate: SurrogateKey, requests: DataFrame
) -> DataFrame:
    """Append new values to the ``lookup`` table, and return ``requests`` with surrogate keys.

    The lookup is append-only, so a surrogate key never changes once assigned.
    """
    draft.append(lookup, surrogate.new_entries(requests, draft.find(lookup)))
    return surrogate.encode(requests, draft.read(lookup))
