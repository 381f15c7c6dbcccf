"""Tenant monitoring and catalog migration on Spark.

Two halves share this package:

* the monitoring lakehouse loads landed admin feeds (activities, workspace,
  capacity, setting, refreshable and Git snapshots, metadata scans) into
  curated tables and answers overview and drill-down questions over them;
* catalog migration reconciles release manifests with a workspace's
  existing catalog, remaps identifiers inside encoded item definitions,
  rebinds model data sources and provisions tables.

Everything is expressed as DataFrame / Spark SQL work so that Catalyst plans
it and the cluster executes it; see ``tenantlake.plans`` for the ready-made
jobs, ``tenantlake.operators`` for the reusable building blocks.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
