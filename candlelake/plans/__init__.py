"""Jobs that populate and maintain the lake: Bronze ingestion, Silver builds, and the daily schedule."""
