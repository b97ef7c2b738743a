"""DataFrame -> DataFrame building blocks of the jobs.

* ``graph`` - links, edges, weights, degrees, backlinks, dangling and external links
* ``degree_stats`` - degree mean, median, extremes, exact and approximate quintiles
* ``pagerank`` - power iteration with total-mass or L1 stopping, top pages
* ``requests`` - request metadata, object lookup, outcome, log rows, severity, alerts
* ``alerts`` - tolerant decoding of alert payloads into audit lines
* ``reports`` - traffic reports over the stored request log
* ``timings`` - stage-timing summaries, running checkpoints, breakdowns, quantiles
* ``normalize`` - IP dimension and request fact loads, training rows
* ``models`` - target checks, seeded split, country lookup, income tree, accuracy
* ``stats`` - histogram order statistics and distributed running sums
"""
