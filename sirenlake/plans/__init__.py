"""Batch jobs that load, stage, enrich, test, publish and maintain the warehouse."""
