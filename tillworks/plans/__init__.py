"""The main pipeline: feeds are ingested raw (bronze), cleaned (silver) and aggregated (gold)."""
