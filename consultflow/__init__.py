"""consultflow: Spark jobs that reshape public-consultation survey collections.

The library reads four collections (consultations, questions, per-question text
analytics and submissions), joins them on the consultation key, unnests their
arrays and builds respondent, answer, consultation and analytics documents, plus
a set of data-quality, reporting, ingest and streaming jobs over the same data.

Everything is expressed as DataFrame plans so that Catalyst and adaptive query
execution choose the physical strategy; Python runs only as Arrow-batched
helpers where Spark has no built-in expression (Unicode normalisation).
"""

__all__ = ["__version__"]

__version__ = "0.2.0"
