"""Operators over snapshots of the airline tables.

positions   where each flight is (shared by reports and changes)
reports     fleet, people, route and dispatch reports
checks      data-quality findings
integrity   key, reference and value rules; cascading deletes and renames
changes     the bulk-change operators and their shared request handling
reconcile   comparison and scoring of expected and actual result captures
graph       reachability and shortest distances over the leg network
"""
