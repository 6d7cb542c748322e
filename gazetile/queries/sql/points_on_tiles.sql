-- Tiling changes no answer, so whole surfaces give the same pairs.
SELECT point_id, id, name, layer FROM covering_places
