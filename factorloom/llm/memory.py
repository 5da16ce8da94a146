"""Utilities for keeping long-running jobs within their container memory limits."""

from __future__ import annotations

import ctypes
import logging
import sys
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# malloc_trim is only available in glibc.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)
# Maps each of the worker's caches to its cache_info() at the end of the previous task.
_caches: dict[Callable, tuple] = {}


def kept_while_used(load: Callable) -> Callable:
    """Cache the latest result of ``load`` in the worker, and evict it when a task ends without having used it."""
    cache = lru_cache(maxsize=1)(load)
    _caches[cache] = cache.cache_info()
    return cache


def release_worker_memory() -> None:
    """Evict idle caches and release unused memory to the OS after a task.

    The Python worker is reused across tasks, and its memory counts against the executor's limit.
    """
    for cache, previous_info in _caches.items():
        if cache.cache_info() == previous_info:
            cache.cache_clear()
        _caches[cache] = cache.cache_info()
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


def release_free_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the OS, like ``jcmd System.trim_native_heap``.

    After planning many jobs, the JIT compiler leaves well over 100 MB of unused memory that still counts
    against the container limit. This is a no-op on JVMs that don't support the command.
    """
    jvm = spark._jvm

    def to_java_array(element_type, *values):
        java_array = spark.sparkContext._gateway.new_array(element_type, len(values))
        for index, value in enumerate(values):
            java_array[index] = value
        return java_array

    # The MBean server's implementation class is not public, so call it by reflection through its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args = to_java_array(
        jvm.Object,
        mbean_name,
        "systemTrimNativeHeap",
        to_java_array(jvm.Object),
        to_java_array(jvm.String),
    )
    try:
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )
    except Py4JJavaError:
        log.info("This JVM can't trim its native heap")
