"""Storage for job output: published tables and scratch tables in the cluster's shared folder."""
