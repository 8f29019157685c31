"""alertlake: Spark jobs for network intrusion-detection alerts.

The library decodes broker messages that carry schema-registry framed, optionally
encrypted Avro alert records, normalises them into typed events and flow labels,
counts them by protocol, signature and message (per event-time second and as
running totals), and maintains keyed tables.  Every operator is a
``DataFrame -> DataFrame`` function that works on batch and streaming inputs.
"""

__version__ = "0.1.0"
