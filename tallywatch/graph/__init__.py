"""Graph algorithms on the network of messenger users.

The iterative algorithms checkpoint their state to shared storage. This truncates the lineage and
limits recomputation after an executor failure to the iterations since the last checkpoint.
"""
