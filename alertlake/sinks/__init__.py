"""Sinks: folders under the shared checkpoint area, snapshots and JSON archives."""
