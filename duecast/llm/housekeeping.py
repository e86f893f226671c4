"""Limit the memory use of long-lived processes over the hundreds of jobs of an iterative operator.

Spark frees a finished job's broadcasts only after garbage collection finds them unreferenced, and
the C allocator retains the memory used to compile query plans. Together these add several hundred
megabytes, enough for a small container to be OOM-killed.
"""

import ctypes
import sys
import time
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# The cleanup interval is this multiple of the last cleanup's duration, which bounds the overhead.
GC_INTERVAL_FACTOR = 20
_next_due = 0.0


def release_driver_memory(spark: SparkSession) -> None:
    """Run garbage collection on the driver JVM and trim its native heap, unless done recently."""
    global _next_due
    start_time = time.monotonic()
    if start_time >= _next_due:
        spark._jvm.System.gc()
        # Not every JVM supports this command.
        with suppress(Py4JJavaError):
            _run_diagnostic_command(spark, "systemTrimNativeHeap")
        _next_due = start_time + GC_INTERVAL_FACTOR * (time.monotonic() - start_time)


def release_worker_memory() -> None:
    """Return freed memory to the OS, so a reused Python worker does not stay at its peak size."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _run_diagnostic_command(spark: SparkSession, command: str) -> str:
    java = spark._jvm.java
    mbean_name = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    # The implementing class is not exported, so its methods cannot be called directly.
    interface = java.lang.Class.forName("javax.management.MBeanServerConnection")
    method = next(
        method for method in interface.getMethods() if method.getName() == "invoke"
    )
    handle = java.lang.invoke.MethodHandles.publicLookup().unreflect(method)
    mbean_server = java.lang.management.ManagementFactory.getPlatformMBeanServer()
    return handle.invokeWithArguments([mbean_server, mbean_name, command, None, None])
