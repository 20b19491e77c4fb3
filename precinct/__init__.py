"""Spark-native build of a city incident data warehouse.

The package turns incident API pages and landed monthly CSV extracts into a
star schema (staging, calendar, location and crime-type dimensions, an
incident fact, daily and yearly marts), keeps type-2 history of crime types,
derives a build audit, evaluates the declared data checks and serves the
reports that sit on top of the marts.

Every operator is a ``DataFrame -> DataFrame`` function; I/O lives in
``precinct.sources`` and ``precinct.plans``; streaming variants live in
``precinct.streaming``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
