"""Retail click activity on Spark.

Shopper actions are priced and promoted, published as JSON activities to a topic,
and ingested back into a keyed, time-ordered activity table.  Bad records are
quarantined, consumed offset ranges go to a ledger, and a restarted job resumes
from its checkpoint or, failing that, from the ledger.  Every operator is a
DataFrame -> DataFrame function, so the same code serves tables and streams.
"""

__all__ = ["schemas", "session"]
