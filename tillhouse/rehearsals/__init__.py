"""End-to-end runs of each job against a folder of deliveries, in a scratch lakehouse.

A rehearsal is a dry run that shows what a job would write without touching production tables. Use it
to test new deliveries, a new release or a recovery procedure. It runs the job's own code, usually in
several loads to exercise the incremental paths too, and returns the stored results.
"""
