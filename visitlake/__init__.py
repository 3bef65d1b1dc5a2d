"""visitlake: a Spark-native ELT engine for web-analytics feeds.

Raw feed records (JSON text with lineage) are flattened into typed session,
hit and daily-visit tables, validated, deduplicated, quarantined and upserted
into marts; quality checks, profiles and traffic metrics run on top.  Every
step is a DataFrame transformation, so Catalyst plans the whole job and the
work is partitioned across the cluster.
"""

__version__ = "0.1.0"
