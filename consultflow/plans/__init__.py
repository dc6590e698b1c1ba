"""The jobs: document collections, reports, ingest, staged and text-mining plans."""
