-- What differs between the stored and the staged place of each id.
SELECT id,
       CASE WHEN staged.name IS NULL THEN 'only_stored'
            WHEN kept.name IS NULL THEN 'only_staged'
            WHEN kept.name = staged.name AND kept.layer IS NOT DISTINCT FROM staged.layer AND kept.geom = staged.geom
            THEN 'same' ELSE 'changed' END AS status,
       kept.name != staged.name AS name_changed,
       CASE WHEN name_changed IS NOT NULL THEN kept.layer IS DISTINCT FROM staged.layer END AS layer_changed,
       kept.geom != staged.geom AS geom_changed
FROM places AS kept FULL JOIN staged_places AS staged USING (id)
