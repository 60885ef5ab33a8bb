"""Jobs for series fetched individually from an API: catalog, observations, revisions and health."""
