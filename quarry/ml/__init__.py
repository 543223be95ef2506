"""MLlib pipelines: colour classification and daily-maximum temperature models."""
