"""Extract device information from user agent strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Recognized operating systems, in order of precedence.
SYSTEMS = ("Mac", "Windows", "Linux")
OTHER_SYSTEM = "Other"


def operating_system(user_agent: Column, systems: Sequence[str] = SYSTEMS) -> Column:
    """Return the first of `systems` in `user_agent` (case-sensitive); 'Other' if none or null."""
    matches = [when(user_agent.contains(system), system) for system in systems]
    return coalesce(*matches, lit(OTHER_SYSTEM))
