"""Bulk replay of the request log, equivalent to applying its statements sequentially.

A statement's ``turn`` is its lowest request id and serves as a logical timestamp. Each row has a
lifetime measured in turns, and all statements are validated against those lifetimes in bulk:

* ``lifetimes`` resolves when each row exists, which covers most inserts and all deletes;
* ``values`` then validates inserts and updates for every table except bookings;
* ``bookings`` handles lab bookings, where request order also resolves scheduling conflicts;
* ``job`` splits the log into batches and commits the tables after each one.
"""
