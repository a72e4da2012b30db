"""Ready-made jobs: each reads a folder of tables and runs one operator with
its documented defaults, writing where the operator stores results."""
