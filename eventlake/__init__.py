"""eventlake: behavioural event analytics on Spark.

Composable DataFrame and Structured Streaming jobs that turn raw logs into
analytics:

* web access logs into hits, sessions, pageviews, visits, traffic metrics and
  funnels (:mod:`eventlake.operators.clickstream`, :mod:`eventlake.operators.funnel`);
* advertising exchange logs into regional reports and per-user tag profiles
  (:mod:`eventlake.operators.ad_reports`, :mod:`eventlake.operators.ad_tags`);
* rating logs into evaluated ALS recommendations (:mod:`eventlake.operators.recommend`);
* CDN log streams into watermarked per-minute traffic totals
  (:mod:`eventlake.operators.traffic`, :mod:`eventlake.streaming.cdn`);
* node heartbeats into liveness reports and text into word counts.

Parsers live in :mod:`eventlake.sources`, writers in :mod:`eventlake.sinks`,
column helpers in :mod:`eventlake.functions` and ready-to-run jobs that read
named Parquet tables from a folder in :mod:`eventlake.plans`.
"""

__version__ = "0.1.0"
