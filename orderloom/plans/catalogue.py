"""Registry of all plans, keyed by name."""

import inspect

from orderloom.plans import customers, ingest, monitoring, publishing, sales, tables

PLANS = {
    name: function
    for module in (customers, ingest, monitoring, publishing, sales, tables)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
