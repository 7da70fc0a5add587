"""Registry of jobs and queries by name: public functions whose first argument is a session."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from rangebook.jobs import (
    archive,
    browse,
    changes,
    deletes,
    dumps,
    edits,
    facts,
    indexes,
    inserts,
    intake,
    load,
    publish,
    refresh,
    registration,
    rejections,
    rules,
    transfers,
    updates,
)
from rangebook.plans.facilities import bookings, labs, machines
from rangebook.plans.learning import forecasts, profiles, recommendations
from rangebook.plans.listings import activity, assets, marks, people
from rangebook.plans.quality import audits, checks
from rangebook.plans.results import gradebook, leaderboards, students, views
from rangebook.plans.teaching import catalogue, instructors, progress, scenarios
from rangebook.replay import job as replay
from rangebook.streaming import grading as grading_streams
from rangebook.streaming import labs as lab_streams
from rangebook.streaming import reports as report_streams

_MODULES = (
    *(publish, load, rules, intake, inserts, updates, deletes, replay, browse),
    *(edits, registration, transfers, changes, facts),
    *(indexes, refresh, dumps, archive, rejections),
    *(grading_streams, report_streams, lab_streams),
    *(gradebook, leaderboards, students, views),
    *(catalogue, instructors, progress, scenarios),
    *(checks, audits),
    *(bookings, labs, machines),
    *(forecasts, profiles, recommendations),
    *(activity, assets, marks, people),
)


def _discover_commands(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
        and inspect.signature(function).return_annotation is DataFrame
    }


COMMANDS = {
    name: func
    for module in _MODULES
    for name, func in _discover_commands(module).items()
}
