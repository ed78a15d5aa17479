"""Spark-native analytics for commodity markets.

Daily price bars, intraday quotes, macro series and news headlines go in; technical
indicators, headline sentiment, risk scores, short-range forecasts and market regimes
come out. Every capability is a DataFrame-to-DataFrame function keyed by instrument
(``symbol``) or news ``topic`` so that it runs over many series at once.

Layout:
  functions/  column expressions and small helpers shared by operators
  sources/    table schemas, ingest and parsing of delivered data, sinks
  operators/  the analytics, as DataFrame -> DataFrame functions
  streaming/  Structured Streaming jobs for the live feeds
  plans/      end-to-end jobs that read the stored tables under a root folder
"""

__version__ = "0.1.0"
