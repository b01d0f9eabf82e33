"""airtrace: wireless-network telemetry analytics on Spark.

Landed management-API records, SNMP walks and traps, packet headers and
controller command output become deduplicated, correlated tables, and the
jobs in ``airtrace.plans`` answer fleet-wide questions over them: which AP
served a client at each moment, how healthy each radio is, how well each
device is sampled and how clients roam. ``airtrace.streaming`` runs the
ingest, SNMP and traffic jobs on Structured Streaming.
"""

__version__ = "0.1.0"
