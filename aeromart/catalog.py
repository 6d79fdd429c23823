"""Registry of the reports and checks that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from aeromart.learning import airports, conditions, flights
from aeromart.learning.holdout import get_holdout_range, get_forecast_range
from aeromart.network import journeys, routes
from aeromart.plans.business_days import arrival_horizon
from aeromart.quality import feeds, outliers, rules, validation
from aeromart.reports import (
    dashboard,
    fleet,
    health,
    revenue,
    tickets,
    traffic,
    weather,
)
from aeromart.sources.readers import Source
from aeromart.sources.tables import AIRPORT_GEO, BOOKING, FLIGHT_REVISION, WEATHER
from aeromart.star.warehouse import Warehouse

WAREHOUSE_REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "top_airport_map_traffic": dashboard.top_airport_map_traffic,
    "top_revenue_airports_map": dashboard.top_revenue_airports_map,
    "top_countries_by_revenue": dashboard.top_countries_by_revenue,
    "top_airlines_by_revenue": dashboard.top_airlines_by_revenue,
    "top_airline_revenue_share": dashboard.top_airline_revenue_share,
    "monthly_revenue_trend": dashboard.monthly_revenue_trend,
    "price_range_distribution": dashboard.price_range_distribution,
    "dashboard_kpis": revenue.headline_figures,
    "daily_revenue_trend": revenue.daily_revenue_trend,
    "traffic_anomalies": outliers.traffic_anomalies,
    "airline_month_cube": revenue.airline_month_cube,
    "airport_peak_hour": traffic.airport_peak_hour,
    "flight_duration_distribution": fleet.flight_duration_distribution,
    "fleet_type_utilization": fleet.fleet_type_utilization,
    "airplane_turnarounds": fleet.airplane_turnarounds,
    "daily_weather_summary": weather.daily_weather_summary,
    "daily_traffic_and_weather": weather.daily_traffic_and_weather,
    "busiest_routes": tickets.busiest_routes,
    "airport_importance": routes.airport_importance,
    "route_network_components": routes.route_network_components,
    "fewest_legs_from_base": routes.fewest_legs_from_base,
    "earliest_arrival_from_hub": journeys.earliest_arrival_from_hub,
    "onward_connections": journeys.onward_connections,
    "predicted_durations": lambda star: flights.predict_duration(
        star, get_holdout_range(star.departure_days())
    ),
    "predicted_fares": lambda star: flights.predict_mean_fare(
        star, get_holdout_range(star.departure_days())
    ),
    "predicted_bookings": lambda star: flights.predict_bookings(
        star, get_holdout_range(star.departure_days())
    ),
    "predicted_conditions": lambda star: conditions.classify_conditions(
        star, get_holdout_range(star.departure_days())
    ),
    "departure_forecast": lambda star: airports.forecast_departures(
        star, get_forecast_range(star.departure_days())
    ),
    "airport_segments": airports.segment_airports,
    "etl_current_status": health.etl_current_status,
    "etl_run_history": health.etl_run_history,
    "run_audit": health.run_audit,
    "row_counts": Warehouse.row_counts,
    "daily_volumes": validation.daily_volumes,
    "loaded_flight_extent": validation.loaded_flight_extent,
    "booking_totals": validation.booking_totals,
    "constraint_audit": rules.constraint_summary,
    "warehouse_rule_audit": rules.audit_warehouse,
}

# These reports also read the source, e.g. for individual bookings, which the warehouse does not store.
SOURCE_WAREHOUSE_REPORTS: dict[str, Callable[[Source, Warehouse], DataFrame]] = {
    "missing_flights_by_date": validation.missing_flights_by_date,
    "revenue_reconciliation": validation.revenue_reconciliation,
    "stale_flight_facts": lambda source, star: validation.stale_flights(
        star, source.read(FLIGHT_REVISION)
    ),
    "overbooked_flights": lambda source, star: outliers.overbooked_flights(
        star, source.read(BOOKING)
    ),
    "route_summary": lambda source, star: revenue.route_summary(
        star, source.read(BOOKING)
    ),
    "ticket_prices": lambda source, star: revenue.ticket_price_distribution(
        star, source.read(BOOKING)
    ),
    "fare_percentiles": lambda source, star: tickets.fare_percentiles(
        star, source.read(BOOKING)
    ),
    "booking_sample": lambda source, star: tickets.sample_bookings(
        star, source.read(BOOKING)
    ),
    "country_pair_traffic": lambda source, star: traffic.country_pair_traffic(
        star, source.read(AIRPORT_GEO)
    ),
    "top_airports_per_country": lambda source, star: traffic.top_airports_per_country(
        star, source.read(AIRPORT_GEO)
    ),
}

SOURCE_CHECKS: dict[str, Callable[[Source], DataFrame]] = {
    "source_rule_audit": rules.audit_source,
    "safety_delay_coverage": feeds.safety_delay_coverage,
    "arrival_horizon": lambda source: arrival_horizon(source, source.departure_days()),
    "weather_key_conflicts": lambda source: feeds.weather_key_conflicts(
        source.read(WEATHER)
    ),
    "weather_station_gaps": lambda source: feeds.weather_station_gaps(
        source.read(WEATHER)
    ),
}
