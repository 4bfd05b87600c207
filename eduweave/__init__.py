"""Spark-native engine for household-survey education indicators.

A survey catalog (the control file) names, for every survey, its source, its
variable mapping and the indicators it needs. The library turns person and
household microdata of all those surveys into one canonical person table,
computes weighted, disaggregated education indicators, checks them for quality
and publishes them as long, wide and report-ready tables. Every operator is a
DataFrame -> DataFrame function keyed by ``survey_id``, so a single Spark plan
serves any number of surveys.
"""

__version__ = "1.0.0"
