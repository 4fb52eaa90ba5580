"""End-to-end jobs.  ``rollsight.plans.jobs`` exposes each as ``job(spark, folder)``."""
