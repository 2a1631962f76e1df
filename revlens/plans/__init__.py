"""Jobs over a landing folder: each composes operators into one Spark plan.

``revlens.plans.workspace.Workspace`` wires the landed tables to the feeds,
clean tables, dimensions and facts lazily; the job modules expose one
function per job taking ``(spark, landing_folder)``.
"""
