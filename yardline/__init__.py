"""yardline: fantasy-football valuation jobs on Spark.

Landed feeds (stats, rosters, projections, draft positions, league responses,
player directories) become partitioned tables; players are scored, totalled,
valued above replacement, tiered and ranked on draft and weekly boards, for
every season in one job.
"""
