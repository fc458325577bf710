"""Support-ticket triage on Spark: cleaning, priority model, knowledge retrieval and answer scoring."""

__all__ = ["schema"]
