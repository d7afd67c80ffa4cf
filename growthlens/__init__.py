"""growthlens: subscription, advertising and e-commerce analytics on Spark.

Loaders turn raw exports into typed tables; reports are lazy
``DataFrame -> DataFrame`` functions over them.  See ``growthlens.jobs``
for ready-to-run jobs that take a session and an export folder.
"""

__version__ = "0.1.0"
