"""Spark jobs that stage, enrich, publish and analyse video-game reviews."""
