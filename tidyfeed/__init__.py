"""tidyfeed: Spark jobs that turn dirty order and customer feeds into clean analytical tables.

The package is organised by what each part does:

- ``functions``: column expressions (money and date parsing, status normalisation).
- ``operators``: reusable DataFrame -> DataFrame operators (newest row per key, checks, sketches).
- ``sources``: readers and writers for the landed feed files and the stored tables.
- ``plans``: the cleaning stages, reports and landing-by-landing refresh jobs.
- ``streaming``: Structured Streaming versions of the refresh jobs.
"""

__all__ = ["schemas", "session"]
