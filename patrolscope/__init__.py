"""patrolscope: analytics of dated, geolocated incident reports on Apache Spark.

``patrolscope.jobs`` holds the runnable jobs (read a source folder, build a report,
write its table); ``patrolscope.plans`` the lazy DataFrame plan of every report;
``patrolscope.streaming`` the Structured Streaming jobs.
"""
