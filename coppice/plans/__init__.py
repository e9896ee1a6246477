"""The named jobs. Each public function takes (spark, folder) and returns a DataFrame.

Beside the code sit reference SQL files (DuckDB dialect) stating what some jobs return;
the tests compare the Spark jobs with them. :func:`reference_sql` resolves a file together
with the views it builds on.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Views a reference query reads besides the delivered tables, in dependency order.
SQL_DEPENDS: dict[str, list[str]] = {
    "ground_points": ["accepted_points"],
    "first_returns": ["accepted_points"],
    "classification_breakdown": ["accepted_points"],
    "tile_point_density": ["accepted_points"],
    "calibration_model_rows": ["load_weighings"],
    "fit_biomass_coefficient": ["load_weighings", "calibration_model_rows"],
    "calibration_residuals": ["fit_biomass_coefficient"],
    "calibration_fit_quality": ["calibration_residuals"],
    "calibration_by_site": ["load_weighings"],
    "calibration_transfer_error": ["load_weighings"],
    "canopy_mask": ["load_raster_cells"],
    "canopy_cover": ["load_raster_cells"],
    "dense_raster": ["load_raster_cells"],
    "gaussian_smooth_raster": ["dense_raster"],
    "raster_gradient": ["gaussian_smooth_raster"],
    "smoothed_height_range": ["gaussian_smooth_raster"],
    "crown_outline_cells": ["dense_raster"],
    "zonal_crown_volume": ["crown_outline_cells"],
    "crown_statistics": ["crown_outline_cells"],
    "crowns_to_carbon": ["zonal_crown_volume"],
    "survey_carbon_totals": ["crowns_to_carbon"],
    "site_carbon_by_year": ["survey_carbon_totals"],
    "plant_growth_between_surveys": ["zonal_crown_volume"],
    "predict_crown_biomass_with_fit": ["fit_biomass_coefficient", "calibration_fit_quality",
                                       "zonal_crown_volume"],
}


def _text(name: str) -> str:
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in SQL_DEPENDS.get(name, []):
        if dep not in seen:
            _closure(dep, seen)
            if dep not in seen:
                seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """Reference SQL of job ``name`` with the views it depends on inlined as CTEs."""
    deps = _closure(name, [])
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep)}\n)" for dep in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
