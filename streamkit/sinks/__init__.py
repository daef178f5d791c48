"""Sinks: headerless CSV, labelled outputs, keyed upserts, key-value hashes, search indexes and topics.

Writers for external systems take a *client factory*: a callable building a
client inside each task, so connections are opened on executors, per
partition, and never shipped from the driver.
"""
